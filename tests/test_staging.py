"""Staged tables and their owners."""

import pytest

from tidemark.sources.staging import FREE_SHUFFLES, Tables, staged


def test_an_owner_deletes_its_own_tables_only(spark):
    mine, other = Tables(), Tables()
    shared = staged(spark.range(3))
    with mine:
        first = staged(spark.range(4).groupBy("id").count())
        with other:
            second = staged(spark.range(5))
        third = staged(spark.range(6))
    assert [t.count() for t in (shared, first, second, third)] == [3, 4, 5, 6]
    mine.release()
    assert (shared.count(), second.count()) == (3, 5)
    for gone in (first, third):
        with pytest.raises(Exception, match="FILE_NOT_EXIST|does not exist"):
            gone.collect()
    assert spark.conf.get(FREE_SHUFFLES) == "false"
