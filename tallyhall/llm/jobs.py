"""Runnable corpus jobs: (spark, folder of tables) -> DataFrame.

Each job applies one operation to a whole table and returns one row per input
row, with checksums where the full output would be as large as the corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.llm import (
    benchmark_overlap,
    bpe,
    chat_format,
    collocations,
    line_quality,
    mixing,
    near_duplicates,
    repeated_passages,
    token_alignment,
    topk_search,
    toxicity,
    url_filter,
    web_archive,
)
from tallyhall.llm.common import materialise, table, word_count
from tallyhall.session import scratch_path

#: Score from which a document counts as toxic.
TOXIC_FROM = 0.3

#: Given URL rules; mined ones judge the other pages.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five most similar vectors for every fiftieth one: ``query_id, rank, vec_id, score``.

    Components count in whole 256ths. Vectors that are NULL, or hold a NULL or
    non-finite component, take no part.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vectors = table(spark, folder, "embeddings").where(F.forall("embedding", finite))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    rows = vectors.select(F.col("vec_id").alias("id"), topk_search.sparse(whole).alias("vector"))
    found = topk_search.top_k(rows.where("id % 50 = 0"), rows, 5)
    return found.select("query_id", "rank", F.col("row_id").alias("vec_id"), "score")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document; see :func:`line_quality.judge`."""
    docs = table(spark, folder, "documents")
    return line_quality.judge(docs, line_quality.fit(docs, table(spark, folder, "labels")))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels no model may learn from: a quarter, by checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Lexicon:
    """A lexicon learned from the labels that aren't held out."""
    return toxicity.fit(docs, labels.where(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document: ``doc_id, held_out, score, predicted``."""
    docs = table(spark, folder, "documents")
    score = toxicity.score(F.col("text"), toxicity_model(docs, table(spark, folder, "labels")))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: ``doc_id, n_shingles, component_id, kept``."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without repeated passages: ``doc_id, text, removed_sentences, removed_words``."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return repeated_passages.without_repeats(docs)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the source mix takes of every document: ``doc_id, size, source_size, target, taken``.

    The mix is written as shards of packed blocks to a new folder under the
    checkpoint folder, and counted from there.
    """
    docs = table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    targets, slots = mixing.pack(docs)
    shards = mixing.write_shards(slots, scratch_path(spark, "mixed-shards"))
    taken = mixing.placements(shards).groupBy(F.col("doc_id").alias("its")).agg(F.sum("words").alias("taken"))
    known = targets.select(F.col("source").alias("of"), "source_size", "target")
    return (
        docs.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("of")))
        .join(taken, F.col("doc_id").eqNullSafe(F.col("its")), "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def chat_digests(records: DataFrame) -> DataFrame:
    """Formats chats (``conv_id, record`` as JSON) and reads them back.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars,
    layout``: checksums of all turns, and of the texts under the loss mask.
    """
    made = records.select("conv_id", chat_format.format_chats(F.col("record")).alias("made"))
    back = made.withColumn("back", chat_format.read_chats(F.col("made.text"), F.col("made.learned")))
    turns = F.array_join(F.transform("back.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("back.turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("back.learned").cast("long").alias("loss_chars"),
        F.sha2("back.learned", 256).alias("loss_sha256"),
        F.length("made.text").cast("long").alias("formatted_chars"),
        F.col("made.layout").alias("layout"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages, reads the archives, and returns what they hold of each page.

    ``page_id, payload_bytes, payload_digest, record_type, refers_to``. The
    archives stay in a new folder under the checkpoint folder.
    """
    pages = table(spark, folder, "pages").select(
        F.concat(F.lit("urn:page:"), F.col("page_id").cast("string")).alias("record_id"),
        F.col("url").alias("uri"), F.col("page_id").alias("preference"), F.col("html").cast("binary").alias("payload"),
    )
    archives = scratch_path(spark, "web-archives")
    web_archive.write(pages, archives)
    page = lambda uri: F.substring_index(uri, ":", -1).cast("long")
    stated = F.substring_index("digest", ":", -1)
    return web_archive.read(spark, archives).select(
        page("record_id").alias("page_id"),
        F.col("length").alias("payload_bytes"),
        F.when(F.col("type") == "revisit", stated).otherwise(F.sha1("payload")).alias("payload_digest"),
        F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL: ``page_id, host, path, rule, verdict``.

    Documents labelled as toxic or of low quality teach what unwanted text is
    like; rules are mined from the URLs of pages that hold such text.
    """
    pages = table(spark, folder, "pages")
    unwanted = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = table(spark, folder, "labels").select("doc_id", unwanted.alias("unwanted"))
    labelled = url_filter.label_pages(pages, table(spark, folder, "documents"), labels)
    return url_filter.judge(pages, materialise(labelled, "labelled-pages"), URL_RULES)


def token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Checks the tokenizer's round trip on every document: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    ``vocabulary``: path of a word-level BPE file, by default word_bpe_49k.json in TOKENIZER_DIR.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = table(spark, folder, "documents").select("doc_id", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), vocabulary).cast("binary"), 256).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document.

    ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``;
    see :func:`token_alignment.align`. ``vocabularies``: the folder of
    byte_bpe_50k.json and piece_bpe_32k.model, by default TOKENIZER_DIR.
    """
    vocabularies = vocabularies or os.environ["TOKENIZER_DIR"]
    paths = (os.path.join(vocabularies, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return token_alignment.align(table(spark, folder, "documents"), *paths).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items.

    ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``; see :func:`benchmark_overlap.overlap`.
    """
    found = benchmark_overlap.overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 firmest phrases of each language; see :func:`collocations.collocations`."""
    return collocations.collocations(table(spark, folder, "documents"))
