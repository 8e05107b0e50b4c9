"""Queries that run each operator on a full table, as functions of (spark, data_dir)."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.llm import (
    grid_join,
    language_model,
    main_text,
    manifest,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    spelling,
    url_filter,
    warc,
)
from fundloom.llm.sketches import SimilarityConfig
from fundloom.llm.tasks import prepare_for_python
from fundloom.sources.files import new_scratch_path
from fundloom.sources.tables import table_path

TABLES = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding", "label"),
    "url_labels": ("url", "verdict"),
    "url_rules": ("host", "path", "verdict"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table and select the columns listed for it in ``TABLES``."""
    return spark.read.parquet(table_path(data_dir, name)).select(*TABLES[name])


def default_tokenizer_file() -> str:
    """Return the path of the word-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add the CRC-32 of each packed piece's token ids, with ``ids`` as the last column."""
    checksum = F.crc32("ids").alias("ids_crc32")
    trailing_cols = ("doc_tokens", "sequence_id", "offset", "copy", "ids")
    return pieces.select("doc_id", "start", "length", checksum, *trailing_cols)


def retrieval_packing(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack related documents into 4096-token sequences and return each piece's position."""
    docs = _read_for_python(spark, data_dir, "documents")
    pieces = packing.pack_documents(docs, tokenizer_file or default_tokenizer_file())
    return with_checksums(pieces).drop("ids")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    extractor = main_text.fit_extractor(read_corpus_table(spark, data_dir, "pages"))
    texts = main_text.extract_main_text(
        _read_for_python(spark, data_dir, "pages"), extractor
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def cotrained_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier co-trained from a small labelled subset."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return quality_classifier.classify_quality(
        _read_for_python(spark, data_dir, "documents"), labels
    )


def rule_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and its keep decision from the weighted rule votes."""
    evaluated = quality_rules.evaluate_documents(
        _read_for_python(spark, data_dir, "documents")
    )
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    decision_cols = ("base_failed", "kept", "quality_probability", "objections")
    return evaluated.select("doc_id", *signal_cols, *decision_cols)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each label's vectors linked by cosine similarity >= 0.93, and keep one per group."""
    return grid_join.group_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read the records back."""
    pages = _read_for_python(spark, data_dir, "pages")
    archives = warc.write_archives(pages, folder or new_scratch_path(spark, "warc"))
    records = warc.resolve_revisits(
        warc.read_archives(archives, payloads=False, strict=True)
    )
    return records.select(
        warc.extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to take from each document, with source weights cycling 3, 1, 2."""
    return mixing.plan_mixture(read_corpus_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model trained on 6/7 of them; the rest are ``held_out``."""
    docs = _read_for_python(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = language_model.train_language_model(docs.filter(~is_held_out))
    scores = language_model.score_documents(docs, model)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's unobfuscated PII by kind, and list all spans, obfuscated or not."""
    detections = personal_data.find_personal_data(
        _read_for_python(spark, data_dir, "documents")
    )
    plain_spans = F.filter("spans", lambda span: span["plain"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(plain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in personal_data.PII_KINDS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 80% of their four-word shingles, and keep one per group."""
    docs = _read_for_python(spark, data_dir, "documents")
    return near_duplicates.group_near_duplicates(
        docs, SimilarityConfig(shingle_words=4)
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Merkle root of all documents and an inclusion proof for each one."""
    return manifest.build_merkle_manifest(
        read_corpus_table(spark, data_dir, "documents")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest url_rules match, else by a model fit on url_labels."""
    pages, labels, rules = (
        read_corpus_table(spark, data_dir, name)
        for name in ("pages", "url_labels", "url_rules")
    )
    return url_filter.classify_urls(pages, rules, url_filter.fit_url_model(labels))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each recurring word to a similar, much more frequent spelling, if there is one."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return spelling.group_variants(spelling.extract_words(docs))


def _read_for_python(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = read_corpus_table(spark, data_dir, name)
    return prepare_for_python(df, df.columns[0])
