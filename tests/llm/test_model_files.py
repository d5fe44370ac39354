"""Tests that models produce identical predictions after a save/load round trip."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.model_files import load_model, save_model
from tallyhouse.llm.pages.boosting import BoostedTrees, fit_trees
from tallyhouse.llm.quality.additive import AdditiveModel, fit_additive
from tallyhouse.llm.quality.classifier import features, score_quality
from tallyhouse.llm.secrets import RandomnessModel
from tallyhouse.llm.toxicity import ToxicityModel, fit_subwords, score_toxicity
from tests.compare import rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose

LABELS = np.arange(40) % 2
TEXTS = pa.array(
    [prose(seed) + " zzz!" * 20 * label for seed, label in enumerate(LABELS.tolist())]
)
RANDOMNESS_MODEL = RandomnessModel((0.25, -4.0, 1.5), threshold=0.5)


def save_and_reload(model, model_dir):
    save_model(model, str(model_dir))
    return load_model(type(model), str(model_dir))


@pytest.mark.parametrize(
    ("fit", "score"),
    [
        (
            lambda: fit_additive(
                features(TEXTS), LABELS, np.ones(len(LABELS)), rounds=5
            ),
            score_quality,
        ),
        (lambda: fit_subwords(TEXTS, LABELS == 1, buckets=1 << 12), score_toxicity),
    ],
    ids=["quality", "toxicity"],
)
def test_round_trip_preserves_classifier_scores(spark, tmp_path, fit, score):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    model = fit()
    original_scores = rows(score(docs_df, model), "doc_id", "score")
    assert len({value for _, value in original_scores}) > 1
    assert (
        rows(score(docs_df, save_and_reload(model, tmp_path)), "doc_id", "score")
        == original_scores
    )


def test_round_trip_preserves_boosted_tree_log_odds(tmp_path):
    examples = np.random.default_rng(0).normal(size=(500, 3)).astype(np.float32)
    trees = fit_trees(examples, examples[:, 0] > examples[:, 1], count=5)
    assert np.array_equal(
        save_and_reload(trees, tmp_path).log_odds(examples), trees.log_odds(examples)
    )


@pytest.mark.parametrize(
    "model", [RANDOMNESS_MODEL, BoostedTrees(()), AdditiveModel(0.5, ())]
)
def test_round_trip_preserves_model_without_arrays(tmp_path, model):
    assert save_and_reload(model, tmp_path) == model


def test_rejects_overwrite_and_model_type_mismatch(tmp_path):
    save_model(RANDOMNESS_MODEL, str(tmp_path))
    with pytest.raises(FileExistsError):
        save_model(RANDOMNESS_MODEL, str(tmp_path))
    with pytest.raises(ValueError, match="holds no ToxicityModel"):
        load_model(ToxicityModel, str(tmp_path))
