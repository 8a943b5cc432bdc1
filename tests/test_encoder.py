import numpy as np
import pytest
from pyspark.sql import functions as F

from tansaku.operators import encoder


def test_terms_of_the_same_passages_are_near(spark):
    texts = [f"{a} {b} room{k}" for k in range(20) for a, b in (("harbour", "boats"), ("forest", "trees"), ("harbour", "ships"), ("forest", "hills"))]
    terms = encoder.learn_terms(spark.createDataFrame([(x,) for x in texts] + [("",), (None,)], "text string"), dim=2)
    encode = encoder.term_encoder(terms, 2)
    asked = spark.createDataFrame([("boats",), ("ships",), ("hills",), ("Boats!",), ("unknown",), (None,)], "text string")
    boats, ships, hills, again, unknown, none = [x[0] for x in asked.select(encode(F.col("text"))).collect()]
    assert np.linalg.norm(boats) == pytest.approx(1) and boats == again and unknown == [0] * 2 and none is None
    assert np.dot(boats, ships) > 0.5 > np.dot(boats, hills)


def test_no_texts(spark):
    terms = encoder.learn_terms(spark.createDataFrame([], "text string"))
    assert spark.range(1).select(encoder.term_encoder(terms)(F.lit("text"))).first()[0] == [0] * 64


def test_training_report(spark, small_root):
    row = encoder.encoder_training_job(spark, small_root).first()
    assert row.passages > 0 and row.cases > 0
    assert 0 <= row.recall_at_10 <= 1 and row.adopted == (row.recall_at_10 > row.baseline_recall_at_10)
    assert (encoder.adopted_encoder(spark, small_root) is not None) == row.adopted
