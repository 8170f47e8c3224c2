"""Test fitting small models on bounded samples of labelled tables. All examples are synthetic."""

import numpy as np
import pyarrow as pa

from bankfolio.llm.frames import sample_examples
from bankfolio.llm.licenses import fit_license_model
from bankfolio.llm.starter import notices
from tests.tables import create_df


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    rows = [(f"{i:0100}", ["main"] if i % 2 else None) for i in range(300)]
    df = create_df(
        spark, [*rows, *rows[:1] * 150, (None, [])], "html string, main array<string>"
    )
    sample = sample_examples(df, max_rows=50)
    assert len(sample) == 50
    assert sample == sample_examples(df.repartition(5), max_rows=50)
    assert sample_examples(df, max_bytes=1000) in (sample[:7], sample[:8], sample[:9])
    assert sorted(sample_examples(df)) == rows
    assert sample_examples(df.limit(0)) == []


def test_model_fitted_on_sample_generalizes_to_held_out_rows(spark):
    paragraphs = notices.labelled_paragraphs()
    df = create_df(spark, paragraphs, "paragraph string, family string")
    sample = sample_examples(df, max_rows=len(paragraphs) // 2)
    model = fit_license_model(sample, notices.templates())
    texts, families = zip(*set(paragraphs) - set(sample))
    predictions = [
        matches[0]["family"] if matches else None for matches in model(pa.array(texts))
    ]
    assert (
        np.mean([predicted == label for predicted, label in zip(predictions, families)])
        > 0.95
    )
