"""Predefined corpus queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory contains the Parquet tables ``documents``, ``labels``, ``pages``, ``conversations`` and
``embeddings``. Tokenizer files are loaded from ``TOKENIZER_DIR``. Where a result or its
method-independent columns can be expressed in plain SQL, a ``*_SQL`` constant holds the DuckDB query.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gelsieve.llm import (
    archive,
    chat,
    jaccard,
    language,
    licenses,
    mixing,
    packing,
    quality,
)
from gelsieve.llm.batches import Batches, map_batches
from gelsieve.llm.impact_search import build_impact_index
from gelsieve.llm.license_rules import BASE_RULES, RULES
from gelsieve.llm.shingles import Similarity
from gelsieve.llm.token_files import write_token_store
from gelsieve.llm.tokenizing import Encoder
from gelsieve.llm.warc import header_field
from gelsieve.sources.scratch import create_scratch_dir, staged
from gelsieve.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_LENGTH = 4096


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences detected in each document and the positions of the four most common licence phrases."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    base_matches = F.filter(
        "matches",
        lambda match: match["rule"].isin([RULES.index(rule) for rule in BASE_RULES]),
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).cast("long").alias("first_word"),
        F.array_max(base_matches["first_word"]).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join(
            F.array_sort(F.array_union(base_matches["label"], "licenses")), ","
        ).alias("labels"),
        "score",
        F.array_join("licenses", ",").alias("resolved_labels"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location of each document piece in the packed training sequences."""
    return piece_report(read_table(spark, data_dir, "documents"))


def piece_report(docs: DataFrame) -> DataFrame:
    """Pack the documents and return one row per piece, with a checksum of the token IDs at its offset."""
    sequences = packing.pack_documents(
        docs, Encoder.from_file("word_bpe_49k.json", end_id=2), SEQUENCE_LENGTH
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    pieces = packing.unpack_pieces(sequences)
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then read them back and return each reconstructed record's metadata."""
    archive_dir = create_scratch_dir(spark, "archive")
    archive.archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return archive.read_archive(spark, archive_dir).select(
        header_field("record", archive.PAGE_FIELD).cast("long").alias("page_id"),
        F.length("content").cast("long").alias("payload_bytes"),
        F.sha2("content", 256).alias("payload_digest"),
        header_field("record", "WARC-Type").alias("record_type"),
        header_field("record", archive.REFERRED_PAGE_FIELD)
        .cast("long")
        .alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), ordered AS (
    SELECT *, first_value(page_id) OVER copies AS original,
           payload_bytes >= 100 AND row_number() OVER copies > 1 AS is_revisit
    FROM payloads WINDOW copies AS (PARTITION BY payload_digest ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, original, NULL) AS refers_to
FROM ordered
"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics, similarity to the trusted set and filter result."""
    scored = score_quality_from_labels(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return scored.select("doc_id", *quality.QUALITY_SCHEMA.names)


def score_quality_from_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents, using those labelled high quality and not labelled toxic as the trusted set."""
    trusted = labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1")
    return quality.score_quality(docs, quality.fit_quality_model(docs, trusted))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.fit_language_model(docs.filter(~held_out))
    return language.identify_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as one training example per participant, identifying speakers by ``role``."""
    return chat.render_per_participant(
        read_table(spark, data_dir, "conversations"), speaker="role"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every 20th vector by quantised inner product, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_impact_index(vectors, scale=64).top_k(
        vectors.filter("vec_id % 20 = 0"), 20, skip_own_id=True
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS impacts
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.impacts, other.impacts)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights 5, 2, 1 assigned round-robin."""
    docs = read_table(spark, data_dir, "documents")
    sizes = staged(
        docs.select("doc_id", "source", mixing.word_count().alias("size")), "sizes"
    )
    mixed = mixing.mix_sources(
        sizes, mixing.round_robin_weights(*SOURCE_WEIGHTS), size=F.col("size")
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read them back and return offsets, token counts and checksums."""
    docs = read_table(spark, data_dir, "documents")
    encoder = Encoder.from_file("byte_bpe_50k.json", end_id=0)
    store = write_token_store(docs, encoder, create_scratch_dir(spark, "tokens"))
    schema = pa.schema(
        dict.fromkeys(("doc_id", "start", "n_tokens", "ids_crc32"), pa.int64())
    )

    def compute_checksums(batches: Batches) -> Batches:
        for batch in batches:
            checksums = [
                zlib.crc32(ids.values.to_numpy().astype("<u4"))
                for ids in batch["token_ids"]
            ]
            yield pa.record_batch(
                [batch["doc_id"], batch["start"], batch["n_tokens"], checksums], schema
            )

    return map_batches(store.documents(), compute_checksums, schema)


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard similarity of at least 0.9."""
    components = jaccard.jaccard_components(
        read_table(spark, data_dir, "documents"), Similarity(3, 90)
    )
    return components.select("doc_id", "n_shingles", "component_id")


NEAR_COPY_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS overlap
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * overlap >= 90 * (a.n_shingles + b.n_shingles - overlap)
), reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n_shingles, min(member) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""
