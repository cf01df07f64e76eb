"""Predefined jobs that run each operator on a full table from a source directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    trim,
    when,
)

from assayer.llm.fingerprints import compute_fingerprints
from assayer.llm.jaccard_join import similarity_classes
from assayer.llm.language_model import (
    build_vocabulary,
    encode_texts,
    score_texts,
    train_language_model,
)
from assayer.llm.line_chunks import remove_duplicate_chunks
from assayer.llm.neighbours import nearest_neighbours
from assayer.llm.packing import PackingStrategy, pack_documents
from assayer.llm.pieces import encode_and_decode, load_codec
from assayer.llm.quality import classify, train_classifier
from assayer.llm.substrings import remove_duplicate_passages
from assayer.llm.warc import PAGE_ID_FIELD, read_warc, write_warc
from assayer.sources.tables import require_columns, repartition_small_scan, table_path
from assayer.workspace import materialize, output_folder, scratch_tables

TABLES = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality"),
    "embeddings": ("vec_id", "embedding"),
    "pages": ("page_id", "url", "html"),
}
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
SCORING_TOKENIZER = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read the required columns of a corpus table, failing fast if any are missing."""
    df = spark.read.parquet(table_path(source, table_name))
    require_columns(df, TABLES[table_name], table_path(source, table_name))
    return df.select(*TABLES[table_name])


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    return repartition_small_scan(read_corpus_table(spark, source, "documents"))


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a document is in `fold`, based on the CRC32 of its id. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def line_chunk_dedup(spark: SparkSession, source: str, min_lines: int = 2) -> DataFrame:
    """Deduplicate line chunks across all documents, keeping the first occurrence of each."""
    return remove_duplicate_chunks(_read_documents(spark, source), min_lines=min_lines)


def packing_layout(
    docs: DataFrame, capacity: int = 4096, tokenizer: str = PACKING_TOKENIZER
) -> DataFrame:
    """Pack `docs` and return each piece's sequence and offset, with a checksum in place of its token ids."""
    pieces = pack_documents(docs, tokenizer, PACKING_END_ID, PackingStrategy(capacity))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def sequence_packing(
    spark: SparkSession,
    source: str,
    capacity: int = 4096,
    tokenizer: str = PACKING_TOKENIZER,
) -> DataFrame:
    """Pack all documents into training sequences and return the position of each piece."""
    return packing_layout(_read_documents(spark, source), capacity, tokenizer)


def near_duplicate_classes(
    spark: SparkSession, source: str, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Cluster documents into connected components by the Jaccard similarity of their word shingles."""
    return similarity_classes(_read_documents(spark, source), width, threshold)


def repeated_passage_report(
    spark: SparkSession, source: str, min_words: int = 13
) -> DataFrame:
    """Count the words in each document's duplicate passages and compute a digest of the remaining words."""
    deduplicated = remove_duplicate_passages(_read_documents(spark, source), min_words)
    kept_text = col("kept")
    n_kept = (
        octet_length(kept_text)
        - octet_length(replace(kept_text, lit(" ")))
        + (kept_text != "").cast("int")
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s(?:\s+|(?<! ))", " ")
    )
    return deduplicated.withColumn("kept", normalized_text).select(
        "doc_id",
        (n_kept + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(kept_text, 256).alias("kept_sha256"),
    )


def language_model_scores(
    spark: SparkSession, source: str, tokenizer: str = SCORING_TOKENIZER
) -> DataFrame:
    """Train a language model on six of seven folds and score every document."""
    docs = _read_documents(spark, source)
    held_out = _in_fold(7, 2)
    with scratch_tables(spark) as store:
        vocabulary = build_vocabulary(docs.filter(~held_out), tokenizer, store=store)
        encoded = encode_texts(docs, vocabulary, store)
        weights = train_language_model(encoded.filter(~held_out), vocabulary)
        scores = materialize(score_texts(encoded, vocabulary, weights)).withColumn(
            "held_out", held_out
        )
    train_tokens = lit(vocabulary.n_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def embedding_neighbours(
    spark: SparkSession, source: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Search all embeddings for the cosine nearest neighbours of each row whose id is divisible by `query_every`."""
    vectors = read_corpus_table(spark, source, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % query_every == 0), k
    )


def page_archive_inventory(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back, and report each page's payload metadata and record type."""
    archive_dir = f"{output_folder(spark, output, 'page_archive_inventory')}/archives"
    write_warc(read_corpus_table(spark, source, "pages"), archive_dir)
    headers = col("headers")
    is_response = col("record_type") == "response"
    page_id = headers[PAGE_ID_FIELD.lower()].cast("long").alias("page_id")
    payload = struct(
        page_id,
        length("payload").cast("long").alias("bytes"),
        sha1("payload").alias("digest"),
    )
    response_payload = when(is_response, payload).alias("own")
    id_columns = [
        headers["warc-record-id"].alias("record_id"),
        headers["warc-refers-to"].alias("refers_to"),
    ]
    records = materialize(
        read_warc(spark, archive_dir).select(
            page_id, "record_type", response_payload, *id_columns
        )
    )
    responses = records.filter(is_response)
    originals = responses.select(
        col("record_id").alias("refers_to"), col("own").alias("original")
    ).distinct()
    resolved = records.filter(~is_response).join(originals, "refers_to", "left")
    return resolved.unionByName(responses, allowMissingColumns=True).select(
        "page_id",
        coalesce("own", "original")["bytes"].alias("payload_bytes"),
        coalesce("own", "original")["digest"].alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train a quality classifier on two thirds of the labels and score every document."""
    held_out = _in_fold(3, 1)
    labels = read_corpus_table(spark, source, "labels").filter(~held_out)
    model = train_classifier(
        read_corpus_table(spark, source, "documents"), labels, "quality"
    )
    score = col("probabilities")[1]
    return classify(_read_documents(spark, source), model).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def piece_round_trip(
    spark: SparkSession, source: str, model: str = PIECE_MODEL
) -> DataFrame:
    """Encode and decode every document with SentencePiece and report whether the round trip is lossless."""
    round_tripped = encode_and_decode(
        _read_documents(spark, source), load_codec(spark, model)
    )
    return round_tripped.select(
        "doc_id",
        coalesce(array_size("ids"), lit(0)).cast("long").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
        col("decoded").eqNullSafe(col("text")).alias("round_trip"),
    )


def document_fingerprints(
    spark: SparkSession, source: str, samples: int = 64
) -> DataFrame:
    """Compute a fingerprint for every document. Similar documents share many fingerprint samples."""
    return compute_fingerprints(_read_documents(spark, source), samples=samples)


JOBS = (
    quality_scores,
    language_model_scores,
    line_chunk_dedup,
    near_duplicate_classes,
    repeated_passage_report,
    document_fingerprints,
    embedding_neighbours,
    page_archive_inventory,
    piece_round_trip,
    sequence_packing,
)
