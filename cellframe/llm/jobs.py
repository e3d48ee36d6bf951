"""Jobs that run the corpus operators with production settings on full tables in a Parquet data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellframe.llm.alignment import align_tokens, score_links
from cellframe.llm.bottom_k import SimilarityThreshold
from cellframe.llm.decontamination import find_contamination
from cellframe.llm.language_model import score_texts
from cellframe.llm.near_duplicates import find_near_duplicates
from cellframe.llm.packing import pack_pieces, tokenize_into_pieces
from cellframe.llm.personal_data import find_personal_data
from cellframe.llm.quality import score_quality, train_quality
from cellframe.llm.sharding import shard_documents
from cellframe.llm.token_counts import count_tokens
from cellframe.llm.top_k import quantize, top_inner_products
from cellframe.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from cellframe.llm.url_filter import classify_urls
from cellframe.sources.local import create_report_df

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
# URL filtering rules as (verdict, host, path prefix).
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
# Pages with fewer bytes of HTML are treated as stubs: boilerplate with almost no text.
STUB_BYTES = 1_000
# PII types included in the report's counts and digest.
_CORE_PII_TYPES = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def assign_fold(num_folds: int) -> Column:
    """Return the zero-based fold of each document, derived from the CRC32 of its ID."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def is_held_out(num_folds: int, held_out_fold: int = 0) -> Column:
    """Return true for documents in the held-out fold and for rows with a null ID."""
    return F.coalesce(assign_fold(num_folds) == held_out_fold, F.lit(True))


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model, holding out the texts and labels of one of five folds."""
    return train_toxicity(
        documents.filter(~is_held_out(5)), labels.filter(~is_held_out(5))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    documents = read_table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        documents,
        train_toxicity_model(documents, read_table(spark, data_dir, "labels")),
    )
    return scored_df.select(
        "doc_id", is_held_out(5).alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word bigram sets are at least 80% similar, keeping the first of each cluster."""
    clusters_df = find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityThreshold(shingle_words=2, percent=80),
    )
    return clusters_df.drop("n_rows")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1024-token sequences, returning each chunk's position and token ID checksum."""
    chunks_df = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every 50th embedding by quantized inner product, excluding itself."""
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_inner_products(
        vectors_df.filter(F.col("vec_id") % 50 == 0), vectors_df, 5
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, with counts and a digest for the four core PII types."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _CORE_PII_TYPES
        ),
        F.sha2(format_spans(filter_spans(*_CORE_PII_TYPES)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition documents into 40 shards of roughly equal byte size, co-locating identical texts."""
    sharded_df = shard_documents(
        read_table(spark, data_dir, "documents"), shards=40, row_overhead=16
    )
    return sharded_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' law",
        "shard",
        "slot",
        "INT(NULL) grown_shard",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document and report how much of it fits in a 512-token budget."""
    return count_tokens(read_table(spark, data_dir, "documents"), budget=512)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with language models trained on nine of ten folds."""
    return score_texts(read_table(spark, data_dir, "documents"), is_held_out(10))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing edits to up to 25% of an item's words."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page using ``URL_RULES``. If no rule matches, block URLs that have served a stub page."""
    pages_df = read_table(spark, data_dir, "pages")
    records = (dict(zip(("verdict", "host", "path"), rule)) for rule in URL_RULES)
    rules_df = create_report_df(
        spark, records, "verdict string, host string, path string"
    )
    return classify_urls(
        pages_df,
        rules_df,
        block_list=pages_df.filter(F.octet_length("html") < STUB_BYTES),
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the alignment links by corpus frequency."""
    aligned_df = align_tokens(read_table(spark, data_dir, "documents"))
    scored_df = score_links(
        aligned_df.withColumn(
            "groups", F.expr("IF(n_groups = 0, '', sha2(groups, 256))")
        )
    )
    return scored_df.select(
        *scored_df.drop("groups").columns, F.col("groups").alias("groups_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality using the labels from two of three folds, and flag the held-out fold."""
    documents = read_table(spark, data_dir, "documents")
    held_out = is_held_out(3, 1)
    model = train_quality(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
