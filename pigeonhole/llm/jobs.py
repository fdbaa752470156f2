"""Jobs that run each operator on a full input table with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    get,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    xxhash64,
)

from pigeonhole.execution import salted_join
from pigeonhole.llm import (
    embedding_dedup,
    language_id,
    mixing,
    packing,
    sentence_dedup,
    sharding,
    simhash,
    suffix_dedup,
)
from pigeonhole.llm.documents import id_sort_key, row_order, text_as_utf8
from pigeonhole.llm.tokenizing import tokenize_and_chunk, tokenizer_path
from pigeonhole.llm.vector_search import VectorIndex
from pigeonhole.llm.vectors import quantize_vector
from pigeonhole.sources.tables import table_path

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
MIN_REPEAT_BYTES = 50
N_SHARDS = 16
# Weights at the start and end of training. They average 5, 2 and 1: high weights decay and low weights ramp up.
SOURCE_WEIGHTS = ((7.5, 2.5), (2.0, 2.0), (0.5, 1.5))
MIX_BUDGET, MAX_EPOCHS = 1.5, 2
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 0
SEQUENCE_TOKENS = 2048


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by cosine similarity of at least 0.95, and mark each group's lowest id as kept."""
    return embedding_dedup.find_near_duplicates(
        _read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen sentence spans and return each document's remaining text."""
    deduplicated = sentence_dedup.remove_repeated_sentences(
        _read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return _build_removal_report(
        deduplicated, "removed_spans", col("kept_text").alias("text")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-byte substring found in an earlier document, and hash each document's remaining bytes."""
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = suffix_dedup.remove_repeated_strings(docs, MIN_REPEAT_BYTES)
    return _build_removal_report(
        deduplicated, sha2("kept_bytes", 256).alias("kept_sha256")
    )


def _build_removal_report(
    deduplicated: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    n_bytes = octet_length(text_as_utf8()).cast("bigint")
    n_spans = size("removed_spans").cast("bigint")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        "n_removed",
        n_spans.alias("n_spans"),
        *extra_cols,
    )


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on three quarters of the documents, and predict every document's language."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    frequencies = language_id.fit_frequencies(docs.where(~held_out))
    predictions = language_id.identify_languages(
        docs.select("doc_id", "text"), frequencies
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every twentieth embedding by inner product, after quantizing to steps of 1/64."""
    vectors = _read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize_vector("embedding", 64).alias("embedding")
    )
    return VectorIndex.build(vectors).search(
        vectors.where(col("vec_id") % 20 == 0), k=20
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, keeping identical texts adjacent."""
    layout = sharding.assign_shards(
        _read_table(spark, data_dir, "documents"), N_SHARDS, by_content=True
    )
    # Adding a shard would shift every shard boundary, so grown_shard is left null.
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return layout.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "byte_offset",
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources to 1.5 times the corpus size, and return each document's sample count and positions.

    Documents are range-sorted by their first position, with unsampled documents last.
    """
    plan = plan_data_mix(_read_table(spark, data_dir, "documents")).orderBy(
        get("positions", 0).asc_nulls_last(), "doc_id"
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def plan_data_mix(docs: DataFrame) -> DataFrame:
    """Plan the curriculum for the given documents using the production settings."""
    return mixing.plan_curriculum(
        docs, mixing.cyclic_schedule(SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize the documents and bin-pack them into 2048-token sequences, aiming to minimize the sequence count."""
    return packing.pack_sequences(
        _tokenize_with_checksums(
            _read_table(spark, data_dir, "documents"), tokenizer_dir
        ).drop("ids"),
        SEQUENCE_TOKENS,
    )


def plan_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each chunk's token id checksum, phase and sequence placement, given documents in training order.

    ``position`` is the number of tokens before the chunk in that order. The token ids are dropped, so planning
    shuffles only a few numbers per chunk.
    """
    chunks = _tokenize_with_checksums(docs, tokenizer_dir, row_order(docs)).drop("ids")
    packed = packing.pack_in_phases(chunks, SEQUENCE_TOKENS)
    return packed.withColumn("position", col("tokens_before")).drop("tokens_before")


def materialize_sequences(
    docs: DataFrame, plan: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the token sequences planned by :func:`plan_sequences`, ordered by phase and shuffled within each phase."""
    join_keys = ["doc_no", "piece", "length", "ids_crc32"]
    doc_no = id_sort_key("doc_id")
    chunks = (
        _tokenize_with_checksums(docs, tokenizer_dir)
        .withColumn("doc_no", doc_no)
        .select(*join_keys, "ids")
        .dropDuplicates(join_keys)
    )
    plan_with_tokens = salted_join(plan.withColumn("doc_no", doc_no), chunks, join_keys)
    return packing.assemble_sequences(plan_with_tokens, "phase").orderBy(
        "phase", xxhash64("sequence_id")
    )


def _tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None, position: Column | None = None
) -> DataFrame:
    tokenizer_file = tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    chunks = tokenize_and_chunk(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, position
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into components connected by a SimHash Hamming distance of at most 2."""
    components = simhash.find_near_duplicates(
        _read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return components.select("doc_id", fingerprint_hex, "component_id", "kept")
