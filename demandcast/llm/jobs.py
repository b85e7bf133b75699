"""Jobs that run each corpus operator on a full table from a data directory and report one row per input.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id,
text) and ``pages`` (page_id, url, html). Reports contain counts and digests instead of full texts, so runs are
cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm import chat, urls
from demandcast.llm.decontamination import find_contamination
from demandcast.llm.interleaving import assign_shards
from demandcast.llm.mixing import assign_cyclic_weights, plan_mix
from demandcast.llm.personal_data import CONTEXT_FREE_RECOGNIZERS, find_personal_data
from demandcast.llm.quality import COUNT_COLUMNS, evaluate_quality, learn_quality_rules
from demandcast.llm.rows import text_or_empty
from demandcast.llm.segmentation import unigram_costs
from demandcast.llm.simhash import find_near_duplicate_groups
from demandcast.llm.spans import remove_span_bytes
from demandcast.llm.suffix_dedup import find_repeats
from demandcast.llm.toxicity import fit_toxicity, score_toxicity

SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    urls.UrlRule(urls.ALLOW, "org", "/"),
    urls.UrlRule(urls.BLOCK, "example.org", "/es/"),
    urls.UrlRule(urls.BLOCK, "example.org", "/en/1"),
    urls.UrlRule(urls.ALLOW, "com", "/fr/"),
    urls.UrlRule(urls.BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def chat_report(events: DataFrame) -> DataFrame:
    """Apply the chat template to an event log, then parse the output to summarize each conversation."""
    template = chat.ChatTemplate()
    parsed = chat.format_chats(events, template).select(
        "conv_id",
        template.read_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            chat.extract_loss_texts(F.col("formatted"), F.col("loss_spans"), template),
            "",
        ).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count statistics and whether it passes the fixed and learned quality rules."""
    docs = read_table(spark, data_dir, "documents")
    rules = learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    return evaluate_quality(docs, rules).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "rejected_by"
    )


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard, slot, stored size and checksum. Shards are balanced by row count."""
    text_bytes = text_or_empty("text").cast("binary")
    size_and_checksum = (F.length(text_bytes).cast("long") + 16).alias("size"), F.crc32(
        text_bytes
    ).alias("text_crc32")
    sharded_docs = assign_shards(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "source", *size_and_checksum
        ),
        SHARDS,
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_docs.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "source"
    )


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's allow/block verdict from the URL rules, falling back to a host model trained on the crawl."""
    pages = read_table(spark, data_dir, "pages")
    costs = unigram_costs(
        pages, urls.extract_visible_text(F.col("html")), urls.UNWANTED_WORDS
    )
    classified = urls.classify_urls(
        pages, urls.fit_url_model(urls.label_by_host_words(pages), costs), URL_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "log_odds")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the context-free kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    context_free_kinds = [recognizer.kind for recognizer in CONTEXT_FREE_RECOGNIZERS]
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in context_free_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*context_free_kinds)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("personal_data")).alias("spans"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and the number of matched items."""
    scanned = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return scanned.select("doc_id", "n_words", "n_hit", n_items, digest, "contaminated")


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).withColumn(
        "taken", F.col("copies") * F.col("size")
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score. Labels for a fifth of the ids are held out for evaluation."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs,
        fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~is_held_out)),
    )
    predicted = (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        predicted,
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bytes of each document are in long duplicate substrings, with a digest of the remainder."""
    annotated = find_repeats(read_table(spark, data_dir, "documents"))
    n_bytes = F.octet_length(text_or_empty("text")).cast("long")
    return annotated.withColumn(
        "rest", remove_span_bytes(text_or_empty("text"), F.col("repeats"))
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("rest")).alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2("rest", 256).alias("kept_sha256"),
    )
