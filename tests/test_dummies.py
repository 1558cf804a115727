"""Test GLMs with dummy variables stored as one integer level per categorical feature."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.models import glm
from loanlens.models.glm import GlmModel, GlmSpec, fit_glms
from tests.support import to_pandas


@pytest.mark.parametrize("link", ["logit", "probit"])
def test_indexed_categories_match_explicit_dummy_columns(spark, tmp_path, link):
    levels = {"a": [1, 2, 4], "none": [], "b": [-1, 1, 9], "like_a": [2]}
    dummy_cols = {
        f"{c}_{v}": F.expr(f"int({c} = {v})") for c in levels for v in levels[c]
    }
    df = spark.range(0, 3000, numPartitions=3).selectExpr(
        *(
            "id",
            "1e4 + sin(id) AS x",
            "id % 5 AS a",
            "nullif(id % 7 - 2, 4) AS b",
            "0 AS none",
        ),
        *("id % 5 AS like_a", "int(pmod(hash(id), 10) <= id % 5) AS y"),
    )
    specs = [
        GlmSpec(["x"], "id >= 1200", link, dummies=levels),
        GlmSpec(["x", *dummy_cols], "id >= 1200", link),
    ]
    indexed, explicit = fit_glms(df.withColumns(dummy_cols), "y", specs)
    assert (indexed.terms, indexed.n, indexed.converged) == (
        explicit.terms,
        explicit.n,
        True,
    )
    assert indexed.coefficients[-2:] == [None, None]
    np.testing.assert_allclose(
        indexed.coefficients[:-2], explicit.coefficients[:-2], rtol=1e-7
    )
    np.testing.assert_allclose(
        indexed.std_errors[:-2], explicit.std_errors[:-2], rtol=1e-7
    )

    indexed.save(spark, f"{tmp_path}/model.json")
    scored = GlmModel.load(spark, f"{tmp_path}/model.json").transform(df, "coded")
    scored = to_pandas(explicit.transform(scored.withColumns(dummy_cols), "plain"))
    np.testing.assert_allclose(scored.coded, scored.plain, atol=1e-9)
