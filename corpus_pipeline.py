"""From raw documents to training tokens: quality filter, exact and near deduplication, source
mixing and tokenization, each stage on all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legajo.llm import byte_bpe, exact_duplicates, quality_classifier, shingle_join, source_mixing
from legajo.llm.tables import free_name, read_corpus_table, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose quality score is below the threshold.

    The classifier learns from the labelled documents among ``docs``.
    """
    labels = read_corpus_table(spark, tables_dir, "labels")
    model = quality_classifier.train_quality_model(docs, labels)
    text, score = free_name(docs, "scored_text"), free_name(docs, "score")
    scored = quality_classifier.score_quality(docs.withColumn(text, F.col("text")), model, text, score)
    return scored.filter(F.col(score) >= quality_classifier.THRESHOLD).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text, and one row of it where rows repeat its id.

    Of equal texts the row of the largest id stays, one without an id only if none has one.
    """
    kept_id, kept_digest, digest, rows = (free_name(docs, name) for name in ("kept_id", "kept_sha256", "text_sha256", "rows"))
    kept = stored(exact_duplicates.exact_duplicates(docs).filter("kept")
                  .groupBy(F.col("doc_id").alias(kept_id), F.col("text_sha256").alias(kept_digest))
                  .agg(F.count(F.lit(1)).alias(rows)), "kept_documents")
    hashed = docs.withColumn(digest, F.sha2(F.coalesce("text", F.lit("")), 256))
    is_kept = F.col("doc_id").eqNullSafe(F.col(kept_id)) & (F.col(digest) == F.col(kept_digest))
    found = hashed.join(kept.filter(F.col(rows) == 1), is_kept, "left_semi")
    repeated = kept.filter(F.col(rows) > 1)
    if not repeated.isEmpty():
        found = found.unionByName(hashed.join(repeated, is_kept, "left_semi").dropDuplicates(["doc_id", digest]))
    return found.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near copies; documents without an id all stay."""
    named = docs.filter(F.col("doc_id").isNotNull())
    kept = shingle_join.similar_documents(named).filter("doc_id = class_id").select("doc_id").distinct()
    return named.join(kept, "doc_id", "left_semi").select(docs.columns).unionByName(docs.filter(F.col("doc_id").isNull()))


def mix_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    Documents that share an id and a source, or have no id, are repeated together.
    """
    sizes = stored(docs.select("doc_id", "source", source_mixing.word_count(F.col("text")).alias("size")), "document_sizes")
    times, key, source = (free_name(docs, name) for name in ("copies", "mixed_id", "mixed_source"))
    copies = (source_mixing.mix_sources(sizes).groupBy(F.col("doc_id").alias(key), F.col("source").alias(source))
              .agg(F.max("copies").alias(times)).filter(F.col(times) > 0))
    same = F.col("doc_id").eqNullSafe(F.col(key)) & F.col("source").eqNullSafe(F.col(source))
    return docs.join(copies, same).withColumn(times, F.explode(F.sequence(F.lit(1), times))).select(docs.columns)


def tokenize_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with the digest of what they decode to."""
    coded = byte_bpe.encoded_and_decoded(docs.select("doc_id", "source", "text"), byte_bpe.default_rank_file())
    return coded.select("doc_id", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        "token_ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_documents),
    ("byte_level_bpe", tokenize_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to ``documents``; each result is stored before the next stage reads it."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus_{name}")
    return docs
