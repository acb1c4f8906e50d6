import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pagetide.sources.scratch import materialize
from tests.llm.support import with_conflicting_columns
from tests.support import bag, make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
JUNK, NULL, EMPTY, COPY, REFLOWED, LONG = range(10_001, 10_007)


@pytest.fixture(scope="module")
def stages(spark, corpus_dir) -> list[list]:
    """Return the rows before and after each stage, using the corpus plus synthetic rows that target the stages."""
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    clean_df = docs.join(
        spark.read.parquet(f"{corpus_dir}/labels.parquet").filter("quality = 1"),
        "doc_id",
        "left_semi",
    )
    texts = [
        row.text
        for row in clean_df.filter("lang = 'en' AND n_chars > 3000")
        .orderBy("doc_id")
        .collect()
    ]
    words = texts[0].split()
    synthetic_rows = [
        (JUNK, "$$$ ".join(words)),
        (NULL, None),
        (EMPTY, ""),
        (COPY, texts[0]),
        (
            REFLOWED,
            "\n".join(" ".join(words[i : i + 300]) for i in range(0, len(words), 300)),
        ),
        *[(LONG, " ".join(reversed(" ".join(texts).split())))] * 2,
        (None, " ".join(words[::3])),
    ]
    synthetic_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, None, None, None) for doc_id, text in synthetic_rows],
    )
    stage_dfs = [with_conflicting_columns(docs.union(synthetic_df))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def test_each_stage_removes_expected_documents(stages):
    ids_by_stage = [{row.doc_id for row in rows} for rows in stages]
    assert all(after <= before for before, after in zip(ids_by_stage, ids_by_stage[1:]))
    assert JUNK not in ids_by_stage[1] and not {NULL, EMPTY} & ids_by_stage[2]
    assert COPY in ids_by_stage[2] - ids_by_stage[3]
    assert REFLOWED in ids_by_stage[3] - ids_by_stage[4]
    assert {LONG, None} <= ids_by_stage[4] == ids_by_stage[5] and len(stages[4]) == len(
        ids_by_stage[4]
    )


def test_filters_retain_clean_documents(spark, corpus_dir, stages):
    clean_ids = {
        row.doc_id
        for row in spark.read.parquet(f"{corpus_dir}/labels.parquet")
        .filter("quality = 1")
        .collect()
    }
    assert len(clean_ids & {row.doc_id for row in stages[2]}) >= 0.99 * len(clean_ids)


def test_lines_are_unique_and_every_word_is_packed(stages):
    assert (
        max(
            bag(
                (line,)
                for row in stages[4]
                for line in row.text.split("\n")
                if line.strip()
            ).values()
        )
        == 1
    )
    assert all(row.n_chars == len(row.text) for row in stages[4])
    assert sum(row.n_tokens for row in stages[5]) == sum(
        len(re.findall(r"\S+", row.text)) for row in stages[4]
    )


@pytest.mark.parametrize("size", [0, 60])
def test_pipeline_end_to_end(spark, small_corpus_dir, tmp_path, size):
    for table_name in ("documents", "labels"):
        df = spark.read.parquet(f"{small_corpus_dir}/{table_name}.parquet")
        df.filter(F.col("doc_id") < size).write.parquet(
            str(tmp_path / f"{table_name}.parquet")
        )
    batches_df = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "text", "batch_id"} <= set(batches_df.columns)
    assert 0.6 * size <= batches_df.select("doc_id").distinct().count() <= size
