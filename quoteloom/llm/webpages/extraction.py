"""Main-text extraction: a conditional random field labels each leaf block as article or boilerplate."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.planning import pushdown_barrier
from quoteloom.llm.tables import read_corpus_table
from quoteloom.llm.webpages.blocks import extract_leaf_blocks
from quoteloom.llm.webpages.crf import LinearChainCRF, fit_crf
from quoteloom.llm.webpages.layouts import generate_synthetic_pages
from quoteloom.llm.workers import iter_texts, map_text, prepare_workers, utf8_bytes

# Training splits each page into chains of at most this many blocks. Decoding uses the whole page.
_MAX_CHAIN_BLOCKS = 64


def label_pages_from_markup(pages: DataFrame, sample_size: int = 400) -> DataFrame:
    """Sample about `sample_size` distinct pages and return `html` and `main_text` for those with article markup."""
    sampled_df = pages.select("html").where(
        F.pmod(F.xxhash64("html"), F.lit(max(1, pages.count()))) < sample_size
    )
    article_text = pushdown_barrier(
        map_text(pages.sparkSession, _extract_marked_text, "html", "string")
    )
    return (
        sampled_df.distinct()
        .withColumn("main_text", article_text)
        .where(F.col("main_text") != "")
    )


def fit_extractor(labelled_df: DataFrame, sample_size: int = 1500) -> LinearChainCRF:
    """Train a CRF on at most `sample_size` chains built from `html` and `main_text` (one line per main block)."""
    prepare_workers(labelled_df.sparkSession)
    step_type = pa.struct({"features": pa.string(), "label": pa.bool_()})

    @F.arrow_udf("array<array<struct<features string, label boolean>>>")
    def build_chains_udf(htmls: pa.Array, main_texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_build_labelled_chains, iter_texts(htmls), iter_texts(main_texts)),
            pa.list_(pa.list_(step_type)),
        )

    chains_df = labelled_df.select(
        F.explode(build_chains_udf(utf8_bytes("html"), utf8_bytes("main_text"))).alias(
            "chain"
        )
    )
    sample = [
        row.chain for row in chains_df.orderBy(F.xxhash64("chain")).take(sample_size)
    ]
    if not sample:
        raise ValueError("the labelled pages hold no text")
    features = [[step.features.split("\n") for step in chain] for chain in sample]
    return fit_crf(features, [[step.label for step in chain] for chain in sample])


def extract_main_text(
    pages: DataFrame, model: LinearChainCRF | None = None
) -> DataFrame:
    """Add a `text` column with the article blocks from the full `html`, one per line, in page order.

    If `model` is omitted, one is trained on synthetic pages and on a sample of `pages` labelled from
    their markup. Malformed HTML is parsed on a best-effort basis. Null pages and pages without an
    article produce an empty string. Other columns and duplicate rows are preserved; an existing `text`
    column is overwritten. Only sampled pages are shuffled.
    """
    spark = pages.sparkSession
    model = model or fit_extractor(
        generate_synthetic_pages(spark).unionByName(label_pages_from_markup(pages))
    )
    return pages.withColumn(
        "text",
        pushdown_barrier(map_text(spark, partial(main_text, model), "html", "string")),
    )


def main_text(model: LinearChainCRF, html: str) -> str:
    """Extract the main text from a single page."""
    blocks = extract_leaf_blocks(html)
    labels = model.decode([block.features for block in blocks])
    return "\n".join(block.text for block, is_main in zip(blocks, labels) if is_main)


def _extract_marked_text(html: str) -> str:
    return "\n".join(
        block.text for block in extract_leaf_blocks(html) if block.marked_main
    )


def _build_labelled_chains(html: str, main_text: str) -> list[list[tuple[str, bool]]]:
    main_lines = set(main_text.split("\n"))
    steps = [
        ("\n".join(sorted(block.features)), block.text in main_lines)
        for block in extract_leaf_blocks(html)
    ]
    return [
        steps[start : start + _MAX_CHAIN_BLOCKS]
        for start in range(0, len(steps), _MAX_CHAIN_BLOCKS)
    ]


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    extracted_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
