"""Main-text extraction from web pages, using a conditional random field (CRF) over leaf blocks."""

from collections.abc import Iterable
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from stressledger.llm.crf import LinearChainCrf, fit_crf
from stressledger.llm.html_blocks import parse_page
from stressledger.llm.html_examples import generate_synthetic_pages
from stressledger.llm.html_features import N_TRANSITION_TYPES, extract_page_features
from stressledger.llm.tasks import iter_texts, utf8
from stressledger.llm.training import sample_by_hash

_BLOCK_SEPARATOR = "\n\n"


def _fit_from_pages(pages: Iterable[tuple[str, str]]) -> LinearChainCrf:
    sequences = []
    for html, main_text in pages:
        blocks, elements = parse_page(html)
        main_blocks = {
            " ".join(block.split()) for block in main_text.split(_BLOCK_SEPARATOR)
        }
        sequences.append(
            (
                extract_page_features(blocks, elements),
                [block.text in main_blocks for block in blocks],
            )
        )
    return fit_crf(sequences, N_TRANSITION_TYPES)


def fit_extractor(labelled_df: DataFrame, max_pages: int = 1_000) -> LinearChainCrf:
    """Fit an extractor on at most `max_pages` rows of `html` and the expected output `text`.

    Blocks in `text` are separated by blank lines. Nulls are treated as empty strings.
    """
    return _fit_from_pages(
        sample_by_hash(
            labelled_df.select("html", "text").fillna(""), max_pages
        ).collect()
    )


@cache
def default_extractor(n_pages: int = 1_000) -> LinearChainCrf:
    """Fit an extractor on synthetic pages in common layouts, for use without labelled data."""
    return _fit_from_pages(generate_synthetic_pages(n_pages))


def extract_page_text(html: str, extractor: LinearChainCrf) -> str:
    """Classify the blocks of one page and concatenate those labelled as main content."""
    blocks, elements = parse_page(html)
    labels = extractor.decode(extract_page_features(blocks, elements))
    return _BLOCK_SEPARATOR.join(
        block.text for block, is_main in zip(blocks, labels) if is_main
    )


def extract_main_text(
    pages_df: DataFrame, extractor: LinearChainCrf, html_col: str = "html"
) -> DataFrame:
    """Add a `text` column with each full page's article blocks, in order, separated by blank lines.

    Null pages, empty pages and pages without an article produce an empty string. When labellings
    tie, the block is excluded. All rows are preserved, including duplicates, as are all columns
    except an existing `text`, which is overwritten.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html, extractor) for html in iter_texts(html_batch)),
            pa.string(),
        )

    return pages_df.withColumn("text", extract(utf8(html_col)))
