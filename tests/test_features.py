"""Pairing of feature and label rows by key."""

import pytest

from tabrisk.sources.features import align_rows


@pytest.mark.parametrize("keys", [[1, 2], [1, 2, 3, 3], [1, 2, 4]])
def test_unmatched_or_repeated_keys_fail_even_a_count(spark, keys):
    left = spark.createDataFrame([(key, 0.5) for key in (1, 2, 3)], "exam_id long, x double")
    right = spark.createDataFrame([(key, 1) for key in keys], "exam_id long, label int")
    with pytest.raises(Exception, match="unmatched or repeated key"):
        align_rows(left, right, "exam_id").count()
