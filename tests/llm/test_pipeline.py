"""End-to-end pipeline test on a synthetic corpus with one case for each stage."""

from corpus_pipeline import PIPELINE_STAGES, run
from quoteloom.llm.bpe import Tokenizer
from quoteloom.llm.tables import SCHEMAS
from tests.llm.corpus import column, make_documents, prose


def test_pipeline_applies_every_stage(spark, tmp_path, target):
    clean_texts = [prose(150, seed) for seed in range(40)]
    benchmark_text = prose(40, 99)
    # The corrupted texts and the password are synthetic.
    corrupted_texts = [
        " ".join(f"{word}$$$" for word in text.split()) for text in clean_texts[:4]
    ]
    dirty_texts = [
        f"{prose(80, 98)} password=made-up-0123",
        clean_texts[0],
        f"{clean_texts[1]} More.",
        f"{prose(90, 97)} {benchmark_text}",
        *corrupted_texts,
    ]
    make_documents(spark, clean_texts + dirty_texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.createDataFrame([(1, benchmark_text)], SCHEMAS["benchmark"]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    tokens = run(spark, str(tmp_path), target)
    assert [
        spark.read.parquet(f"{target}/{name}").count() for name, _ in PIPELINE_STAGES
    ] == [44, 42, 41, 41, 41]
    expected = [*clean_texts, f"{prose(80, 98)} [ASSIGN]"]
    assert column(Tokenizer(spark).decode(tokens), "decoded") == [
        text.encode() for text in expected
    ]
    assert column(spark.read.parquet(f"{target}/secrets"), "n_chars") == list(
        map(len, expected)
    )
    assert all(column(tokens, "round_trip"))
