"""Tables that are empty, hold columns with clashing names, or texts made to upset an operator; all made up."""

import os

import corpus_pipeline
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopsnap.llm import language_model, mixing, near_duplicates, personal_data, quality, toxicity

CLASHES = ("quality", "votes", "measures", "kept", "group", "n_shingles", "topic", "chance", "code", "root", "node", "items", "key")
SCHEMA = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in CLASHES)
PROSE = " ".join(f"word{k % 97} goes on." if k % 9 else f"then {k}" for k in range(60))


@pytest.fixture(scope="module")
def clashing(spark):
    texts = [PROSE, PROSE + " end", PROSE.replace("goes", "went"), None, ""]
    return spark.createDataFrame([(k, t, "en", "web", *CLASHES) for k, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("stage", [
    quality.keep_good_documents, near_duplicates.drop_near_duplicates, personal_data.mask_personal_data, mixing.sample_documents,
])
def test_stages_leave_other_columns_alone(clashing, stage):
    result = stage(clashing)
    assert result.columns == clashing.columns
    rows = result.collect()
    assert rows and all(r[c] == c for r in rows for c in CLASHES)
    assert stage(clashing.limit(0)).count() == 0


def test_long_runs_of_zeros_are_no_address():
    spans = personal_data.find_spans("0" * 5000 + ".1.1.1 and " + "1" * 5000 + ".1.1.1")
    assert spans["ip"] == [(0, 5006)]


def test_toxicity_without_both_labels():
    texts = pa.array(["some text", ""])
    assert toxicity.fit_toxicity([], []).score(texts).max() < 0.5
    assert toxicity.fit_toxicity(["a", "b"], [1, 1]).score(texts).min() > 0.5


def test_nothing_is_known_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = language_model.score_texts(docs, language_model.train_language_model(docs.limit(0), path)).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in rows} == {(1, 3, 0, 0.0), (2, 1, 0, 0.0)}


def test_pipeline_runs_from_texts_to_ids(spark, tmp_path, clashing):
    clashing.where(F.col("doc_id") != 2).write.parquet(str(tmp_path / "documents.parquet"))
    ids = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(ids) <= 1 and all(r.doc_id == 0 and len(r.ids) > 60 for r in ids)
