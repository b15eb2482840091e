"""Test that models score identically after a save/load round trip. All texts, URLs and findings are synthetic."""

import pytest

from roadtoll.errors import UnsafeOverwriteError, MissingInputError
from roadtoll.folders import scratch
from roadtoll.llm.ppm import PpmModel
from roadtoll.llm.secret_scan import SecretModel
from roadtoll.llm.trees import Ensemble
from roadtoll.llm.url_filter import UrlModel, classify_urls
from tests.helpers import assert_same_rows, frame, rows
from tests.llm.corpus import create_documents_df, generate_text


def test_saved_language_model_loads_after_scratch_cleanup(spark, tmp_path):
    held_out_df = create_documents_df(
        spark, [(1, generate_text(1, 30) + " xyz"), (2, None)]
    )
    with scratch():
        model = PpmModel.train(
            create_documents_df(spark, [(0, generate_text(0, 200))]),
            order=2,
            fold_case=True,
        )
        expected = rows(model.score(held_out_df))
        model.save(str(tmp_path / "model"))
    assert_same_rows(
        rows(PpmModel.load(spark, str(tmp_path / "model")).score(held_out_df)), expected
    )


def test_saved_url_model_returns_same_probabilities(spark, tmp_path):
    labelled_urls = [
        (f"http://site{n}.{'biz/77?x=1' if n % 3 else 'org/news'}", n % 3 > 0)
        for n in range(30)
    ]
    urls_df = frame(spark, "url string, blocked boolean", labelled_urls)
    model = UrlModel.train(urls_df)
    model.save(str(tmp_path / "model"))
    loaded_model = UrlModel.load(spark, str(tmp_path / "model"))
    assert_same_rows(
        rows(classify_urls(urls_df, loaded_model)), rows(classify_urls(urls_df, model))
    )


def test_saved_model_cannot_be_overwritten_or_loaded_as_another_type(spark, tmp_path):
    model = SecretModel(
        Ensemble("if({features}[0] <= 8.5D, 0.0D, 1.0D)"), ("clé", "key")
    )
    model_dir = str(tmp_path / "m")
    model.save(model_dir)
    with pytest.raises(UnsafeOverwriteError):
        SecretModel(Ensemble("0.0D"), ()).save(model_dir)
    with pytest.raises(MissingInputError):
        UrlModel.load(spark, model_dir)
    assert SecretModel.load(spark, model_dir) == model
