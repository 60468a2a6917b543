"""TF-IDF features with the defaults of the classic text vectorizer.

    terms(d) = runs of 2+ letters, digits or underscores in normalized d
    idf(t)   = ln((1 + n) / (1 + df(t))) + 1       n counts every document
    x(d, t)  = count(d, t) * idf(t) / ||row d||     L2 per document
    columns  = terms in code-point order

The feature layout is sparse throughout: long ``(doc, term, weight)`` rows
for analysis and one packed ``(idx, val)`` row per document for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.text import normalize_text, terms
from revlens.operators.ranking import sampled_rank


def term_counts(docs: DataFrame, key: str = "review_id", text: str = "review_text",
                normalized: bool = False, extra: list[str] | None = None) -> DataFrame:
    """``(key, *extra, term, count)`` for every term of every document.

    ``extra`` columns (functions of the key, such as the rating or product)
    ride along with each term, so reports that group terms by them need no
    join back to the documents. When ``docs`` is already hash-partitioned by
    ``key`` (as current reviews are), the count needs no shuffle.
    """
    extra = extra or []
    body = F.col(text) if normalized else normalize_text(text)
    return (docs.select(key, *extra, F.explode(terms(body)).alias("term"))
                .groupBy(key, *extra, "term").agg(F.count(F.lit(1)).alias("count")))


def fit_vocabulary(counts: DataFrame, n_docs: int) -> DataFrame:
    """``(term, term_index, df, idf)``: every term, numbered in code-point order.

    ``n_docs`` counts all documents, including those without terms.
    """
    doc_freq = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log((F.lit(1.0) + F.lit(float(n_docs))) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    ranked = sampled_rank(doc_freq, ["term"], rank_col="term_index")
    return ranked.select("term", F.col("term_index").cast("int").alias("term_index"),
                         F.col("df").cast("long").alias("df"), idf.alias("idf"))


def tfidf_weights(counts: DataFrame, vocab: DataFrame, key: str = "review_id") -> DataFrame:
    """``(key, term, term_index, weight)``, L2-normalized per document.

    Terms missing from ``vocab`` are dropped before normalizing, so a
    vocabulary fitted on other documents works too. The join to the
    vocabulary is left to AQE: broadcast while the vocabulary is small, a
    skew-split sort-merge join when it is not (hot terms occur in most docs).
    """
    raw = (counts.join(vocab.select("term", "term_index", "idf"), "term")
                 .select(key, "term", "term_index", (F.col("count") * F.col("idf")).alias("raw")))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(key)))
    return raw.select(key, "term", "term_index", (F.col("raw") / norm).alias("weight"))


def pack_weights(weights: DataFrame, key: str = "review_id") -> DataFrame:
    """One row per document: terms sorted by index, as ``idx``/``val`` arrays (no intercept)."""
    pairs = F.array_sort(F.collect_list(F.struct("term_index", "weight")))
    return (weights.groupBy(key).agg(pairs.alias("_pairs"))
                   .select(key,
                           F.transform("_pairs", lambda p: p["term_index"]).alias("_idx"),
                           F.transform("_pairs", lambda p: p["weight"]).alias("_val")))


def assemble_features(docs: DataFrame, weights: DataFrame, dim: int, key: str = "review_id",
                      label: str = "rating", extra: list[str] | None = None) -> DataFrame:
    """``(key, idx, val, label, dim, *extra)``: one sparse row per document.

    ``idx`` is 0 (the intercept) followed by term_index + 1 in ascending
    order; ``val`` is 1.0 followed by the weights. Documents without terms
    keep their row as ``[0]``/``[1.0]``: the left join keeps them.
    """
    packed = pack_weights(weights, key)
    extra = extra or []
    idx = F.concat(F.array(F.lit(0)),
                   F.coalesce(F.transform("_idx", lambda i: i + 1), F.array().cast("array<int>")))
    val = F.concat(F.array(F.lit(1.0)),
                   F.coalesce(F.col("_val"), F.array().cast("array<double>")))
    return (docs.select(key, F.col(label).alias("label"), *extra)
                .join(packed, key, "left")
                .select(key, idx.alias("idx"), val.alias("val"), "label",
                        F.lit(int(dim)).alias("dim"), *extra))
