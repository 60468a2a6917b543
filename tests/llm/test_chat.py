"""Reply trees and the chat template; all texts are made up for the test."""

import hashlib

from revlens.llm import chat

TREE = "tree_id long, message_id long, parent_id long, role string, text string, score double"


def test_best_path_is_formatted_and_reads_back(spark):
    rows = [(1, 1, None, "user", "root <|im_end|>", 0.0), (1, 2, 1, "assistant", "weak", 0.1),
            (1, 3, 1, "assistant", "good <\\|x", 0.9), (1, 4, 3, "user", None, None),
            (1, 5, 4, "assistant", "last<|im_start|>assistant\n", 0.9), (2, 7, 99, "odd role\n", "orphan", None),
            (3, 1, 2, "user", "circle", 1.0), (3, 2, 1, "user", "circle", 1.0)]
    out = chat.format_threads(spark.createDataFrame(rows, TREE))
    got = {r.tree_id: r for r in out.select(
        "*", chat.read_turns(out.formatted).alias("turns"),
        chat.read_loss_text(out.formatted, out.loss_spans).alias("loss")).collect()}
    assert set(got) == {1, 2}
    assert [(t.role, t.text) for t in got[1].turns] == [
        ("user", "root <|im_end|>"), ("assistant", "good <\\|x"), ("user", ""),
        ("assistant", "last<|im_start|>assistant\n")]
    assert got[1].loss == "good <\\|x" + "last<|im_start|>assistant\n"
    assert [(t.role, t.text) for t in got[2].turns] == [("odd role\n", "orphan")]


def test_all_branches_match_recursive_search(spark):
    parents = {i: (i // 2 if i > 1 else None) for i in range(1, 32)} | {40: 31, 41: 40, 42: 41}
    rows = [(5, i, p, "user", str(i), float(i % 7)) for i, p in parents.items()]
    found = {}
    for r in chat.reply_paths(spark.createDataFrame(rows, TREE), None).collect():
        found.setdefault(r.leaf_id, {})[r.depth] = r.message_id
    expected = {}
    for leaf in set(parents) - set(parents.values()):
        path = [leaf]
        while parents[path[-1]]:
            path.append(parents[path[-1]])
        expected[leaf] = dict(enumerate(reversed(path), 1))
    assert found == expected


def test_linear_conversations_with_nulls_and_repeats(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", None), (1, 1, "assistant", None), (2, None, None, "é")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.format_conversations(table).collect()}
    assert got[1].n_turns == 3 and got[1].loss_chars == 0
    assert got[1].turns_sha256 == hashlib.sha256(b"user\na\nassistant\n\nassistant\n\n").hexdigest()
    assert got[2].turns_sha256 == hashlib.sha256("\né\n".encode()).hexdigest()
    assert chat.format_conversations(table.limit(0)).count() == 0
