"""Queries that run each operator with its production parameters, given a session and a data directory.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glucolake.errors import NoInputError
from glucolake.llm import bpe, mixing, multi_index, quality, toxicity
from glucolake.llm.chain_crf import ChainModel
from glucolake.llm.corpus import use_small_batches
from glucolake.llm.exact_dedup import find_exact_duplicates
from glucolake.llm.jaccard_join import find_near_duplicates
from glucolake.llm.main_text import fit_extractor, label_from_markup, extract_main_text
from glucolake.llm.repeated_text import remove_duplicate_spans
from glucolake.llm.url_filter import apply_url_rules
from glucolake.llm.vocabulary import Vocabulary, load_vocabulary
from glucolake.sources.tables import table_path
from glucolake.storage.filesystem import Location

SOURCE_WEIGHTS = (1.0, 2.0, 3.0)
MAX_EPOCHS = 3.0
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
TOKENIZER_FILE = "byte_bpe_50k.json"
QUERY_SPACING = 50


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with all its columns. Also configures the session to use small batches for text."""
    use_small_batches(spark)
    return spark.read.parquet(table_path(data_dir, table_name))


def load_default_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the byte-level vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return load_vocabulary(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )


def build_default_mix_plan(doc_sizes: DataFrame) -> DataFrame:
    """Plan a corpus-sized mix with source weights cycling through 1, 2, 3 and at most three epochs per source."""
    return mixing.plan_mix(
        doc_sizes,
        mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS),
        max_epochs=MAX_EPOCHS,
    )


def fit_default_toxicity_model(
    spark: SparkSession, data_dir: str
) -> toxicity.ToxicityModel:
    """Train the toxicity model on the four of five label folds that :func:`toxicity_scores` does not hold out."""
    train_labels = read(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    return toxicity.fit_toxicity_model(read(spark, data_dir, "documents"), train_labels)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words and copies that each document contributes to the mix."""
    doc_sizes = mixing.compute_document_sizes(read(spark, data_dir, "documents"))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    copy_counts = mixing.count_copies(doc_sizes, build_default_mix_plan(doc_sizes))
    return copy_counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A third of the labels is held out for evaluation."""
    doc_statistics = quality.compute_document_statistics(
        read(spark, data_dir, "documents")
    )
    is_held_out = _in_fold(1, of=3)
    model = quality.fit_quality_model(
        doc_statistics, read(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = doc_statistics.withColumn("score", quality.predict_quality(model))
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", _predicted_label()
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. A fifth of the labels is held out."""
    prediction = toxicity.predict_toxicity(
        fit_default_toxicity_model(spark, data_dir)
    ).alias("found")
    scored = (
        read(spark, data_dir, "documents")
        .select("doc_id", prediction)
        .select("doc_id", "found.*")
    )
    return scored.select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        "score",
        _predicted_label(),
        "spans",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applied rule and verdict for each page's URL. Pages that match no rule are allowed."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = spark.range(1).select(F.inline(rule_array)).toDF("host", "path", "verdict")
    return apply_url_rules(
        read(spark, data_dir, "pages").select("page_id", "url"), rules
    ).select("page.page_id", "host", "path", "rule", "verdict")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count, at a Jaccard threshold of 0.8 on five-word shingles."""
    return find_near_duplicates(read(spark, data_dir, "documents"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and passages seen earlier in the corpus, returning the remaining text and removed spans."""
    return remove_duplicate_spans(read(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of every fiftieth vector."""
    embeddings = read(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_SPACING == 0)
    return multi_index.search(multi_index.build_index(embeddings, k=5), queries, k=5)


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    return bpe.encode_documents(
        read(spark, data_dir, "documents"), load_default_vocabulary(spark)
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(
        read(spark, data_dir, "documents"), load_default_vocabulary(spark)
    ).select(
        "doc_id",
        (F.length("packed") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text.

    The model is trained on ``labelled_pages`` (html, main_text) or, if that table is missing, on pages whose
    markup identifies the article. Raises :class:`NoInputError` if there are pages but no training data.
    """
    pages = read(spark, data_dir, "pages")
    has_labels = Location(spark, f"{data_dir}/labelled_pages.parquet").exists()
    model = fit_extractor(
        read(spark, data_dir, "labelled_pages")
        if has_labels
        else label_from_markup(pages)
    )
    if not len(model.weights) and not pages.isEmpty():
        raise NoInputError(
            f"no page in {data_dir} is labelled or marks its article; add labelled_pages.parquet"
        )
    return extract_page_texts(pages, model)


def extract_page_texts(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = pages.select("page_id", "url", extract_main_text(model).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and mark the newest (largest) id as kept."""
    groups = find_exact_duplicates(
        read(spark, data_dir, "documents"), ignore_case=True, keep_largest=True
    )
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % of == fold, F.lit(False)
    )


def _predicted_label() -> Column:
    return (F.col("score") >= 0.5).cast("int").alias("predicted")
