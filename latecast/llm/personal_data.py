"""Detect and redact personal data (PII) in documents."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, substring

from latecast.llm.pii_examples import generate_synthetic_examples
from latecast.llm.pii_patterns import Span
from latecast.llm.rows import bounded_sample
from latecast.llm.skip_chain import SkipChainModel, fit_skip_chain

# Long enough to provide context around the synthetic entities in a training example.
_PASSAGE_CHARACTERS = 400


def fit_tagger(
    documents: DataFrame, annotations: DataFrame | None = None, max_examples: int = 1000
) -> SkipChainModel:
    """Train the tagger on ``max_examples`` passages of ``documents`` with synthetic entities added.

    ``annotations`` (text, spans) adds up to ``max_examples`` texts with manually labelled names,
    secrets and numbers. Training takes a few seconds on the driver, regardless of corpus size.
    """
    sample = bounded_sample(documents.select("text"), max_examples, "text").dropna()
    passages = sample.select(substring("text", 1, _PASSAGE_CHARACTERS)).collect()
    examples = generate_synthetic_examples(
        [passage for (passage,) in passages], max_examples
    )
    if annotations is not None:
        labelled = bounded_sample(
            annotations.select("text", "spans").dropna(), max_examples, "text"
        )
        examples += [
            (text, [Span(*span) for span in spans])
            for text, spans in labelled.collect()
        ]
    return fit_skip_chain(examples)


def with_personal_data(documents: DataFrame, tagger: SkipChainModel) -> DataFrame:
    """Add the PII ``spans`` (kind, start, end) detected in each document's full text.

    Offsets are in code points with an exclusive end, and spans are sorted by start. The email, ip,
    card and phone kinds come from validated patterns; they may overlap, and the tagger treats them
    as fixed. The tagger adds name, secret and number, where number covers digits such as a local
    phone number or the last digits of a card. Null or empty text has no spans. The result depends
    only on the text, so duplicate rows get identical spans.
    """

    @arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def detect_spans(texts: pa.Array) -> pa.Array:
        span_type = pa.struct(
            [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
        )
        return pa.array(
            [tagger.spans(text.as_py() or "") for text in texts], pa.list_(span_type)
        )

    return documents.withColumn("spans", detect_spans("text"))


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with its kind in brackets, merging overlapping spans."""

    @arrow_udf("string")
    def redact(texts: pa.Array, all_spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), all_spans.to_pylist(), strict=True)
        return pa.array(
            [text and _redact_text(text, row_spans or []) for text, row_spans in rows],
            pa.string(),
        )

    return redact(text, spans)


def _redact_text(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind']}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
