"""The corpus operators applied to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlens.llm import decontaminate, language, lexical, manifest, mixing, packing, pages, polytope, sharding, simhash, surrogates, token_counts, topk
from alertlens.session import job_folder


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one corpus table of a table folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


#: Key of the surrogates where SURROGATE_KEY names none. It gives no protection: set your own.
OPEN_KEY = "surrogates of the example tables"
SHARD_BYTES = 64 << 20


def fold(id_col: str, folds: int = 5) -> Column:
    """A fixed number from 0 to ``folds - 1`` for every id, for setting rows aside."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def surrogate_key() -> bytes:
    return os.environ.get("SURROGATE_KEY", OPEN_KEY).encode()


def surrogate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text with personal data replaced, and the number of replacements."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return surrogates.replace_entities(docs, surrogate_key(), count_col="n_replaced")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document when shards hold at most 64 MiB of text."""
    sharded = sharding.assign_shards(table(spark, root, "documents"), SHARD_BYTES)
    return sharded.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.col("shard.name").alias("shard"),
        F.col("shard.bytes").alias("shard_bytes"),
        F.col("shard.over_limit").alias("over_limit"),
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, whole or in reordered parts."""
    found = decontaminate.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability under a model of four fifths of the documents."""
    scores = mixing.score_texts(table(spark, root, "documents"), fold("doc_id") == 1)
    return scores.withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    found = pages.main_text(table(spark, root, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long")).withColumnRenamed("id", "page_id")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of the documents."""
    docs = table(spark, root, "documents")
    model = language.train(docs.where(fold("doc_id") != 0))
    named = language.identify(docs.select("doc_id", "text"), model)
    return named.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "lang_pred", "score")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens.

    Starts from an empty cache; ``token_counts.count_tokens`` takes a lasting one.
    """
    cache = f"{job_folder(spark, 'llm')}/token-counts"
    counts = token_counts.count_tokens(table(spark, root, "documents"), tokenizer_file(), cache)
    counts = counts.withColumn("over_limit", F.col("n_tokens") > 512)
    return counts.withColumnRenamed("id", "doc_id")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 5 embeddings most similar to each whose id is divisible by 50."""
    vectors = table(spark, root, "embeddings").select(
        F.col("vec_id").alias("id"), topk.quantised(F.col("embedding")).alias("vector")
    )
    found = topk.nearest(vectors.where("id % 50 = 0"), vectors, k=5)
    return found.withColumnRenamed("id", "vec_id")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 2048 tokens."""
    pieces = packing.pack(table(spark, root, "documents"), tokenizer_file(), with_ids=False)
    return pieces.drop("ids").withColumnRenamed("id", "doc_id")


def simhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(table(spark, root, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """A proof for every document against one root, and which of them fail once line feeds are lost.

    Every second document, by a checksum of its id, is checked with all line
    feeds of its text deleted, as if a copy had damaged it.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = table(spark, root, "documents")
    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    seen = [F.translate("text", "\n", "") if column == "text" else F.col(column) for column in columns]
    docs = docs.withColumn("seen", F.when(damaged, manifest.row_digest(*seen)))
    proofs = manifest.prove(docs, columns, keep=["seen"])
    found = manifest.folded(F.coalesce("seen", "leaf"), F.col("path"))
    return proofs.select(
        F.col("id").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        F.sha2(manifest.siblings(F.col("path")), 256).alias("proof_sha256"),
        found.alias("folded_root"),
        (found == F.col("root")).alias("verified"),
    )


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match the words of each benchmark item best."""
    found = lexical.rank_documents(table(spark, root, "documents"), table(spark, root, "benchmark"), k=50)
    return found.withColumnsRenamed({"query": "item_id", "id": "doc_id"})


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 5 embeddings found nearest by cosine to each whose id is divisible by 50."""
    vectors = table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return polytope.search(vectors.where("id % 50 = 0"), vectors, k=5).withColumnRenamed("id", "vec_id")
