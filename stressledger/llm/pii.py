"""PII detection and redaction using boosted trees over overlapping candidate spans.

Rule-based matches are always accepted. High-recall patterns generate additional candidates, which
boosted trees score on format and context features. A candidate is accepted if its calibrated
probability meets the threshold for its PII kind.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce
from pyspark.sql.pandas.types import from_arrow_type

from stressledger.llm.boosting import BoostedTrees, fit_boosted_trees, fit_calibration
from stressledger.llm.pii_candidates import (
    PII_KINDS,
    Span,
    find_candidate_spans,
    find_rule_based_spans,
    extract_span_features,
)
from stressledger.llm.pii_examples import generate_synthetic_examples
from stressledger.llm.tasks import iter_texts, utf8
from stressledger.llm.training import sample_by_hash

Example = tuple[str, list[Span]]

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "chance": pa.float64(),
        }
    )
)
_CANDIDATE_BATCH_SIZE = 4_096
_HOLDOUT_INTERVAL = 3


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees with a margin-to-probability calibration curve and per-kind thresholds."""

    trees: BoostedTrees
    calibration: tuple[np.ndarray, np.ndarray]
    thresholds: dict[str, float]

    def _likely_spans(self, text: str) -> Iterator[tuple[float, float, Span]]:
        candidates = find_candidate_spans(text)
        while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
            margins = self.trees.margins(
                np.array([extract_span_features(text, span) for span in batch])
            )
            for margin, probability, span in zip(
                margins, np.interp(margins, *self.calibration), batch
            ):
                if probability >= self.thresholds[span.kind]:
                    yield margin, float(probability), span

    def find(self, text: str) -> list[tuple[str, int, int, float | None]]:
        """Return (kind, start, end, probability) for each span, sorted by start and then kind.

        Rule-based spans have no probability. Candidates are added in descending score order and
        skipped only if all their non-space characters are already covered, so no part of an
        accepted candidate is left exposed.
        """
        detections = [(*span, None) for span in find_rule_based_spans(text)]
        if ranked_candidates := sorted(self._likely_spans(text), reverse=True):
            covered = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4") == ord(
                " "
            )
            for _, start, end, _ in detections:
                covered[start:end] = True
            for _, probability, (kind, start, end) in ranked_candidates:
                if not covered[start:end].all():
                    covered[start:end] = True
                    detections.append((kind, start, end, probability))
        return sorted(
            detections, key=lambda span: (span[1], PII_KINDS.index(span[0]), span[2])
        )

    def redact(self, text: str) -> str:
        """Replace each span with a placeholder such as <EMAIL>, merging overlapping spans."""
        parts, cursor = [], 0
        for kind, start, end, _ in self.find(text):
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])


def _build_labelled_candidates(
    examples: Iterable[Example],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    candidates = [
        (extract_span_features(text, span), span in true_spans, span.kind)
        for text, true_spans in examples
        for span in find_candidate_spans(text)
    ]
    if not candidates:
        raise ValueError(
            "The labelled texts hold too few candidate spans to learn from."
        )
    return tuple(map(np.array, zip(*candidates)))


def _select_min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the threshold with the lowest holdout cost, with ties going to the one nearest the Bayes optimum."""

    def cost(threshold: float) -> tuple[float, float]:
        predictions = probabilities >= threshold
        weighted_errors = (
            miss_cost * (labels & ~predictions).sum() + (predictions & ~labels).sum()
        )
        return weighted_errors, abs(threshold - 1 / (1 + miss_cost))

    return min((percent / 100 for percent in range(5, 100, 5)), key=cost)


def _fit_from_examples(examples: list[Example], miss_cost: float) -> PiiDetector:
    train_examples = [
        example for index, example in enumerate(examples) if index % _HOLDOUT_INTERVAL
    ]
    trees = fit_boosted_trees(*_build_labelled_candidates(train_examples)[:2])
    features, labels, kinds = _build_labelled_candidates(examples[::_HOLDOUT_INTERVAL])
    margins = trees.margins(features)
    calibration = fit_calibration(margins, labels)
    probabilities = np.interp(margins, *calibration)
    thresholds = {
        kind: _select_min_cost_threshold(
            probabilities[kinds == kind], labels[kinds == kind], miss_cost
        )
        for kind in PII_KINDS
    }
    return PiiDetector(trees, calibration, thresholds)


def fit_detector(
    labelled_df: DataFrame, max_texts: int = 6_000, miss_cost: float = 2
) -> PiiDetector:
    """Fit a detector on up to `max_texts` rows of `text` and `spans`, a list of (kind, start, end).

    One third of the rows is held out for calibration and threshold selection, where a false
    negative costs `miss_cost` times as much as a false positive. Null texts and span lists are
    treated as empty.
    """
    rows = sample_by_hash(labelled_df.select("text", "spans"), max_texts).collect()
    return _fit_from_examples(
        [(text or "", [*map(tuple, spans or [])]) for text, spans in rows], miss_cost
    )


@cache
def default_detector(n_examples: int = 6_000, miss_cost: float = 2) -> PiiDetector:
    """Fit a detector on synthetic examples, for use when no labelled data is available."""
    return _fit_from_examples(list(generate_synthetic_examples(n_examples)), miss_cost)


def find_pii(
    docs_df: DataFrame, detector: PiiDetector, text: str = "text"
) -> DataFrame:
    """Add a `spans` column of detected PII: `kind`, `start`, `end` and `chance` (probability).

    The full text of each document is scanned. Offsets are in code points, and `chance` is null for
    rule-based matches. Null and empty texts have no spans. All rows, including duplicates, and all
    columns are preserved, except that an existing `spans` column is overwritten.
    """

    @arrow_udf(from_arrow_type(_SPANS_ARROW_TYPE))
    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(map(detector.find, iter_texts(texts)), _SPANS_ARROW_TYPE)

    return docs_df.withColumn("spans", find_spans(utf8(text)))


def redact_pii(
    docs_df: DataFrame, detector: PiiDetector, text: str = "text"
) -> DataFrame:
    """Redact PII in the text column. Null or PII-free texts and other columns are unchanged."""

    @arrow_udf("string")
    def redact_or_null(texts: pa.Array) -> pa.Array:
        results = (
            (detector.redact(original), original) for original in iter_texts(texts)
        )
        return pa.array(
            [
                None if redacted == original else redacted
                for redacted, original in results
            ],
            pa.string(),
        )

    return docs_df.withColumn(text, coalesce(redact_or_null(utf8(text)), text))
