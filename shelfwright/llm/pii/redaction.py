"""Select and redact PII spans from overlapping candidates, using boosted trees and calibrated thresholds."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfwright.llm.arrays import sizes_to_offsets, iter_text_slices
from shelfwright.llm.boosting import BoostedTrees
from shelfwright.llm.calibration import (
    fit_temperature,
    find_precision_threshold,
    sigmoid,
)
from shelfwright.llm.frames import column, text_or_empty, with_struct_fields
from shelfwright.llm.pii.candidates import (
    PREFILTER_PATTERN,
    Candidates,
    generate_candidates,
)
from shelfwright.llm.pii.examples import Example, generate_examples, generate_tables
from shelfwright.llm.pii.features import CONTEXT_CHARS, extract_features
from shelfwright.llm.pii.rules import PII_TYPES, Span, find_rule_spans
from shelfwright.llm.workers import prepare_workers

# Hold out every Nth text from training to calibrate the temperature and thresholds.
CALIBRATION_STRIDE = 4

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_rule": pa.bool_(),
        "probability": pa.float64(),
    }
)
_FINDINGS_TYPE = pa.struct({"pii": pa.list_(_SPAN_TYPE), "redacted": pa.string()})


@dataclass(frozen=True)
class PiiModel:
    """A classifier that accepts candidates whose calibrated probability exceeds their PII type's threshold."""

    trees: BoostedTrees
    temperature: float
    thresholds: dict[str, float]

    @classmethod
    def fit(cls, examples: Sequence[Example], precision: float = 0.98) -> "PiiModel":
        """Train on exact matches with the annotated spans, and choose thresholds that reach `precision`."""
        batches = list(_iter_candidate_features([example.text for example in examples]))
        if not batches:
            raise ValueError("the examples hold nothing that looks like personal data")
        indexed_spans = [
            pair
            for text_indices, candidates, _ in batches
            for pair in zip(text_indices, candidates.spans())
        ]
        feature_matrix = np.vstack([features for *_, features in batches])
        labels = np.array(
            [span in examples[text_index].spans for text_index, span in indexed_spans]
        )
        is_holdout = np.array(
            [
                (text_index + 1) % CALIBRATION_STRIDE == 0
                for text_index, _ in indexed_spans
            ]
        )
        trees = BoostedTrees.fit(feature_matrix[~is_holdout], labels[~is_holdout])
        pii_types = np.array([span.kind for _, span in indexed_spans])[is_holdout]
        logits, labels = trees.logits(feature_matrix[is_holdout]), labels[is_holdout]
        temperature = fit_temperature(logits, labels)
        probs = sigmoid(logits / temperature)
        thresholds = {
            pii_type: find_precision_threshold(
                probs[pii_types == pii_type], labels[pii_types == pii_type], precision
            )
            for pii_type in PII_TYPES
        }
        return cls(trees, temperature, thresholds)

    def accepted(self, texts: Sequence[str]) -> dict[int, list[tuple[float, Span]]]:
        """Return the accepted candidates as (probability, span) pairs, keyed by text index."""
        spans_by_text = defaultdict(list)
        thresholds = np.array([self.thresholds[pii_type] for pii_type in PII_TYPES])
        for text_indices, candidates, features in _iter_candidate_features(texts):
            probs = sigmoid(self.trees.logits(features) / self.temperature)
            is_accepted = probs > thresholds[candidates.kinds]
            spans = Candidates(*(values[is_accepted] for values in candidates)).spans()
            for text_index, prob, span in zip(
                text_indices[is_accepted].tolist(), probs[is_accepted].tolist(), spans
            ):
                spans_by_text[text_index].append((prob, span))
        return spans_by_text


@cache
def default_model() -> PiiModel:
    """Return a model trained on synthetic examples, so redaction is consistent across corpora."""
    return PiiModel.fit(generate_examples() + generate_tables())


def redact_pii(
    docs: DataFrame, model: PiiModel | None = None, *, text_col: str = "text"
) -> DataFrame:
    """Scan each full text and add its PII spans as `pii` and the text with placeholders as `redacted`.

    `pii` lists (`kind`, `start`, `end`, `by_rule`, `probability`) in `PII_TYPES` order, then by start.
    Rule matches are always included, with a null probability. Accepted candidates are added in descending
    probability order, unless rule matches fully cover them or they overlap a previously added candidate.

    A null text has no spans and stays null. Rows are independent, so IDs and duplicates have no effect.
    Other columns pass through, but an existing `pii` or `redacted` is replaced. Empty input returns no rows.
    """
    prepare_workers()
    model = model or default_model()

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def find_pii(texts: pa.Array) -> pa.Array:
        chunks = [
            _detect_and_redact(texts[text_slice], model)
            for text_slice in iter_text_slices(texts)
        ]
        return pa.chunked_array(chunks, _FINDINGS_TYPE).combine_chunks()

    findings_df = with_struct_fields(
        docs, find_pii(text_or_empty(text_col)), *_FINDINGS_TYPE.names
    )
    return findings_df.withColumn("redacted", F.coalesce("redacted", column(text_col)))


def _iter_candidate_features(
    texts: Sequence[str],
) -> Iterator[tuple[np.ndarray, Candidates, np.ndarray]]:
    """Yield batches of (text indices, candidates, features), searching the texts as one concatenated string."""
    separator = "\n" * CONTEXT_CHARS
    joined_text = separator.join(texts)
    offsets = sizes_to_offsets(
        np.array([len(text) + len(separator) for text in texts], np.int64)
    )
    for candidates in generate_candidates(joined_text):
        text_indices = np.searchsorted(offsets, candidates.starts, side="right") - 1
        relative_candidates = Candidates(
            candidates.kinds,
            candidates.starts - offsets[text_indices],
            candidates.ends - offsets[text_indices],
        )
        yield text_indices, relative_candidates, extract_features(
            joined_text, candidates
        )


def _detect_and_redact(texts: pa.Array, model: PiiModel) -> pa.Array:
    """Return the spans and redacted text per input. Unchanged text is left null to avoid sending it back."""
    rows = [([], None)] * len(texts)
    row_indices = pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN, ignore_case=True)
    )
    prefiltered_texts = texts.take(row_indices).to_pylist()
    accepted = model.accepted(prefiltered_texts)
    for text_index, (row_index, text) in enumerate(
        zip(row_indices.to_pylist(), prefiltered_texts)
    ):
        if spans := _select_spans(text, accepted[text_index]):
            rows[row_index] = (spans, _redact_spans(text, spans))
    return pa.array(rows, _FINDINGS_TYPE)


def _select_spans(text: str, accepted: list[tuple[float, Span]]) -> list[tuple]:
    spans = [(*span, True, None) for span in find_rule_spans(text)]
    rule_mask = bytearray(len(text))
    model_mask = bytearray(len(text))
    for _, start, end, *_ in spans:
        rule_mask[start:end] = b"\1" * (end - start)
    ranked_candidates = sorted(
        accepted, key=lambda item: (-item[0], item[1].start - item[1].end, item[1])
    )
    for prob, (pii_type, start, end) in ranked_candidates:
        if not all(rule_mask[start:end]) and not any(model_mask[start:end]):
            model_mask[start:end] = b"\1" * (end - start)
            spans.append((pii_type, start, end, False, prob))
    return sorted(spans, key=lambda span: (PII_TYPES.index(span[0]), *span[1:3]))


def _redact_spans(text: str, spans: list[tuple]) -> str:
    """Replace spans with placeholders. Overlapping spans are merged and use the first span's placeholder."""
    parts, cursor = [], 0
    for pii_type, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{pii_type.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
