"""The operators applied to a folder of Parquet tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparsely.llm import decontamination, fingerprints, jaccard_join, languages, lines, manifest, mixing, quality, sharding, urls, whitening
from sparsely.llm.tables import read_table


def document_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: sets of 4 words, similarity 0.85 or more."""
    return jaccard_join.near_duplicate_groups(read_table(spark, tables_dir, "documents"), words=4, percent=85)


#: Weights that sources take in turn; size of the mix against all words; most copies of a document.
MIX = {"weights": (3, 1, 2), "share": 1.5, "most": 2}


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document: sources weigh 3, 1, 2 in turn."""
    rows = mixing.mixed(read_table(spark, tables_dir, "documents"), **MIX)
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return rows.select("doc_id", "size", "source_size", "target", taken, "copies", "source")


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and documents of every source before and after the mix, against its target."""
    rows = document_mix(spark, tables_dir).groupBy("source").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("size").alias("words"), F.max("target").alias("target"), F.sum("taken").alias("taken"),
        F.count(F.when(F.col("copies") == 0, 1)).alias("left_out"), F.count(F.when(F.col("copies") > 1, 1)).alias("repeated"),
    )
    return rows.withColumn("off_target", F.when(F.col("target") > 0, F.col("taken") / F.col("target") - 1))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited text's and to its neighbour's."""
    return fingerprints.compared_with_edits(read_table(spark, tables_dir, "documents"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in passages of the benchmark."""
    return decontamination.contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def held_out() -> F.Column:
    """The quarter of documents that language models don't learn from."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(4)) == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", held_out())
    model = languages.train(docs.where("not held_out"))
    return languages.identified(docs.select("doc_id", "held_out", "text"), model).drop("text")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of all documents along a curve through source, language and length."""
    docs = read_table(spark, tables_dir, "documents")
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    crc = F.crc32(F.coalesce("text", F.lit("")))
    dimensions = sharding.document_dimensions()
    slim = docs.select("doc_id", size.alias("size"), crc.alias("text_crc32"), *(value.alias(name) for name, value in dimensions.items()))
    rows = sharding.sharded(slim, {name: F.col(name) for name in dimensions})
    return rows.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")


URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule that decides about each page's URL, and its verdict."""
    return urls.judged(read_table(spark, tables_dir, "pages"), spark.createDataFrame(URL_RULES, "rule string, verdict string"))


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn for their likeness to those labelled good; as large a share as is labelled so."""
    docs, share = quality.with_labels(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return quality.resampled(docs, share)


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proof of every document against one digest of all, and what it says once line ends are lost.

    Of every second document, by a hash of its id, a copy without line ends is held against the proof.
    """
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    seen = F.when(damaged, manifest.row_digest(*fields, F.replace("text", F.lit("\n"), F.lit(""))))
    leaf = manifest.row_digest(*fields, F.col("text"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", leaf.alias("leaf"), seen.alias("seen"))
    rows = manifest.manifest(docs, "source", "doc_id", "leaf")
    rows = rows.withColumn("folded_root", manifest.folded(F.coalesce("seen", "leaf"), F.col("path")))
    proof = manifest.proof_digest(F.col("path")).alias("proof_sha256")
    return rows.select("doc_id", "leaf", "subroot", "root", proof, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of every embedding on the four components that vary most."""
    rows = whitening.whitened(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))


def document_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the lines found in ten documents or more."""
    rows = lines.without_shared_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    kept = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return rows.select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))
