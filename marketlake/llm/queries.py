"""Predefined jobs, each applying one operator to a full table in a corpus directory."""

import os
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.sql import literal, is_in
from marketlake.functions.text import replace_pattern
from marketlake.llm import byte_tokens, credentials, personal_data, pieces, quality
from marketlake.llm.corpus import read_corpus_table
from marketlake.llm.decontamination import find_contamination
from marketlake.llm.jaccard import cluster_near_duplicates
from marketlake.llm.language import identify_languages, train_language_model
from marketlake.llm.licenses import scan_licenses
from marketlake.llm.page_diff import extract_main_text
from marketlake.llm.passages import remove_repeated_passages
from marketlake.llm.personal_examples import (
    build_corpus_examples,
    build_synthetic_examples,
)
from marketlake.llm.spans import format_spans
from marketlake.llm.spelling import group_variants, extract_words
from marketlake.llm.token_alignment import align_tokenizers
from marketlake.llm.url_filter import UrlRule, filter_urls
from marketlake.llm.url_templates import learn_templates
from marketlake.session import materialize

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_MODEL_FILE = "byte_bpe_50k.json"

# Explicit allowlist and blocklist rules for the crawl.
URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

# Matches HTML tags, comments, and boilerplate elements that contain no main content.
_MARKUP_PATTERN = r"(?is)<(head|script|style|nav|aside|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>"
_MIN_WORDS_PATTERN = r"\A(?:\s*+\S++){20}"


def load_piece_model(tokenizer_dir: str | None = None) -> pieces.PieceModel:
    """Load the SentencePiece model from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return pieces.load_model(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / PIECE_MODEL_FILE
    )


def load_byte_model(tokenizer_dir: str | None = None) -> byte_tokens.ByteLevelModel:
    """Load the byte-level BPE model from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return byte_tokens.load_model(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / BYTE_MODEL_FILE
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_shared_lines"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and hash the matched item ids."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark"), window=10
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "longest_match",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and those learned from the labels."""
    statistics = materialize(
        quality.compute_text_statistics(
            read_corpus_table(spark, data_dir, "documents")
        ),
        "text-statistics",
    )
    rules = quality.train_quality_rules(
        statistics, read_corpus_table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality.apply_quality_rules(statistics, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    model = load_piece_model(tokenizer_dir)
    encoded = pieces.encode(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"), model
    )
    return pieces.decode(encoded.drop("text"), model).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(btrim(to_json(token_ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of secrets and linked credential parts in each document."""
    detections = credentials.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    )
    return _build_span_report(
        detections, credentials.BASE_KINDS, is_in("span.kind", credentials.BASE_KINDS)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the passages of 50 or more words that appear in an earlier document."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a third of them from training."""
    held_out_expr = "crc32(string(doc_id)) % 3 <=> 1 AS held_out"
    docs = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "lang", held_out_expr
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels. The score is 1 for a fixed phrase, else the highest containment or 0."""

    def format_labels(labels_expr: str) -> str:
        return f"array_join(sort_array(array_distinct({labels_expr})), ',')"

    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.start) AS first_word",
        "array_max(phrases.start) AS last_word",
        f"{format_labels('phrases.label')} AS base_labels",
        f"{format_labels('concat(phrases.label, filter(notices, notice -> notice.is_best).label)')} AS labels",
        "IF(size(phrases) > 0, 1D, coalesce(array_max(notices.containment), 0D)) AS score",
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and links, at Jaccard similarity 0.85 on four-word shingles."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, using a detector trained on corpus contexts and synthetic examples."""
    docs = read_corpus_table(spark, data_dir, "documents")
    detector = personal_data.train_detector(
        build_corpus_examples(docs).union(build_synthetic_examples(spark))
    )
    detections = personal_data.find_personal_data(docs, detector)
    return _build_span_report(detections, personal_data.BASE_PATTERNS, "span.is_base")


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report how common its alignment links are."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    digest_exprs = {"groups_sha256": "IF(n_groups = 0, '', sha2(groups, 256))"}
    return align_tokenizers(
        docs,
        load_byte_model(tokenizer_dir),
        load_piece_model(tokenizer_dir),
        digest_exprs,
    ).documents.drop("text")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word with at least five letters and three occurrences to its canonical spelling."""
    return group_variants(
        extract_words(read_corpus_table(spark, data_dir, "documents"), min_length=5)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to the labels of pages with the same template.

    A page is labelled unwanted if it has fewer than twenty words after removing markup and boilerplate.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    has_min_words = f"{replace_pattern('html', _MARKUP_PATTERN, ' ')} RLIKE {literal(_MIN_WORDS_PATTERN)}"
    labelled = pages.selectExpr("url", f"({has_min_words}) IS NOT TRUE AS unwanted")
    return filter_urls(
        pages.select("page_id", "url"), learn_templates(labelled), URL_RULES
    ).drop("url")


def _build_span_report(
    detections: DataFrame, base_kinds: Iterable[str], base_condition: str
) -> DataFrame:
    """Return per-kind counts and a digest of the base spans, plus all spans formatted as a string."""
    base_spans = f"filter(spans, span -> {base_condition})"
    count_exprs = (
        f"bigint(size(filter({base_spans}, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in base_kinds
    )
    digest_expr = f"sha2({format_spans(base_spans)}, 256) AS base_sha256"
    return detections.selectExpr(
        "doc_id", *count_exprs, digest_expr, f"{format_spans('spans')} AS spans"
    )
