"""The operators applied to the tables of a folder, and the stages of the corpus pipeline.

Every function takes ``(spark, base_dir)`` and covers its whole table; a stage
takes ``(spark, docs, base_dir)`` and keeps the columns of ``docs``.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    ball_tree, embedding_links, fill_middle, language_model, licenses, manifest, mixing, packing, quality, simhash,
    token_matrix, toxicity, url_filter,
)
from tessera.sources.tables import read_table

TOXIC = 0.5
GOOD = 0.3
SITE_RULES = [
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def _fold(key: str, folds: int):
    return F.crc32(F.col(key).cast("string")) % folds


def _taught(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels that models may learn from; one in five documents is held out."""
    return read_table(spark, base_dir, "labels").where(_fold("doc_id", 5) != 0)


def _scored(docs: DataFrame, score, threshold: float) -> DataFrame:
    return docs.select(
        "doc_id", F.coalesce(_fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each document is toxic, and the decision at 0.5."""
    docs = read_table(spark, base_dir, "documents")
    model = toxicity.fit_toxicity(docs, _taught(spark, base_dir))
    return _scored(docs, model.probability(docs["text"]), TOXIC)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each document is of good quality, and the decision at 0.3."""
    docs = read_table(spark, base_dir, "documents")
    model = quality.fit_quality(docs, _taught(spark, base_dir))
    return _scored(docs, model.probability(docs["text"], docs["n_chars"]), GOOD)


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest document id in its group of near-copies."""
    groups = simhash.simhash_components(read_table(spark, base_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of each document in a mixture whose source weights are smoothed by a square root."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", "n_chars")
    return mixing.mix_sources(docs).select("row.doc_id", "row.source", "slot", "position")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's place in sequences of 2048 words without two near-copies or two documents of a source."""
    docs = read_table(spark, base_dir, "documents")
    groups = simhash.simhash_components(docs).groupBy(F.col("doc_id").alias("of")).agg(F.min("component_id").alias("cluster"))
    sized = docs.select("doc_id", "source", packing.word_length(F.col("text")).alias("length"))
    grouped = sized.join(groups, F.col("doc_id").eqNullSafe(F.col("of")))
    return packing.pack_documents(grouped, length=F.col("length"), cluster=F.col("cluster"))


def without_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents not predicted toxic by a model of the folder's labels."""
    model = toxicity.fit_toxicity(docs, _taught(spark, base_dir))
    return docs.where(model.probability(docs["text"]) < TOXIC)


def without_poor(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents predicted good by a model of the folder's labels."""
    model = quality.fit_quality(docs, _taught(spark, base_dir))
    return docs.where(model.probability(docs["text"], docs["n_chars"]) >= GOOD)


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return simhash.keep_one_per_group(docs)


def in_source_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, in the order of the source mixture."""
    return mixing.in_mixed_order(docs)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Each document's place in packed sequences, which follow the stored order of the documents."""
    return packing.pack_documents(docs, stored_order=True)


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence labels of each document, with the places of the phrases that always count."""
    scanned = licenses.scan_licenses(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    matches = F.col("licenses.matches")
    base = F.filter(matches, lambda m: m["rank"] == 0)
    starts = F.transform(F.col("base"), lambda m: m.start.cast("long"))
    return scanned.select("doc_id", "licenses.n_words", matches.alias("matches"), base.alias("base")).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        licenses.joined_labels(F.col("base")).alias("base_labels"),
        licenses.joined_labels(F.col("matches")).alias("labels"),
        licenses.confidence(F.col("matches")).alias("score"),
    )


def linked_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate links of each embedding at a cosine of 0.9, its group, and whether it stays."""
    linked = embedding_links.link_embeddings(read_table(spark, base_dir, "embeddings"))
    return linked.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product, in steps of 1/64, for one embedding in twenty."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = read_table(spark, base_dir, "embeddings").where(finite).select(
        "vec_id", F.transform(x, lambda v: F.floor(64 * v)).alias("vector")
    )
    return ball_tree.top_inner_products(whole, F.col("vec_id") % 20 == 0, 20)


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of each document under a bigram model; one document in seven is held out."""
    learn = F.coalesce(_fold("doc_id", 7) != 2, F.lit(True))
    scores = language_model.score_texts(read_table(spark, base_dir, "documents"), learn)
    return scores.withColumn("held_out", ~F.col("learned")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def token_matrices(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as packed matrices of token ids, 2048 wide."""
    return token_matrix.pack_token_ids(read_table(spark, base_dir, "documents"))


def dataset_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digest, proof and root of each document, with a trial that lower-cases one text in three.

    ``verified`` tells whether the document as it then stands still leads to the root.
    """
    docs = read_table(spark, base_dir, "documents")

    def digest(text: Column) -> Column:
        return manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    leaves = docs.select("doc_id", "lang", digest(F.col("text")).alias("leaf"),
                         F.when(_fold("doc_id", 3) == 0, digest(lowered)).alias("altered"))
    proven = manifest.merkle_manifest(leaves, "leaf", "doc_id", "lang")
    found = F.coalesce("row.altered", "row.leaf")
    return proven.select(
        "row.doc_id", "row.leaf", "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof_sha256"),
        manifest.folded(found, F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def middles_to_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each document is rearranged for filling in the middle, with digests of the result and of the text restored from it."""
    docs = fill_middle.fill_in_middle(read_table(spark, base_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "rearranged.*"
    )
    return docs.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by site rules or else by how its characters read."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, SITE_RULES).select("row.page_id", "host", "path", "rule", "verdict", "score")
