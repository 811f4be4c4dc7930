from random import Random

import pytest

from tallymill.operators.as_of import as_of_join
from tests.support.compare import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize("forward", [False, True])
def test_deduplicates_facts_and_joins_nearest_entry_by_key(any_spark, forward):
    choice = Random(0).choice
    keys = [*[1] * 6, 2, 3, None]
    facts = [(choice([*keys, 4]), choice(range(40)), n) for n in range(300)]
    entries = [
        (choice(keys), choice(range(5, 35)), n, choice(["a", "b", None]))
        for n in range(80)
    ]

    def find_nearest_entry(key, time, _id):
        candidates = [
            e[1:]
            for e in entries
            if key and e[0] == key and (e[1] >= time if forward else e[1] <= time)
        ]
        return (min if forward else max)(candidates, default=(None, None, None))

    joined_df = as_of_join(
        any_spark.createDataFrame(
            facts + facts[:30] + facts[:1] * 150, "key int, time int, id int"
        ),
        any_spark.createDataFrame(
            entries + entries[:1] * 50,
            "key int, entry_time int, entry_id int, state string",
        ),
        on="key",
        fact_order=("time", "id"),
        entry_order=("entry_time", "entry_id"),
        forward=forward,
    )
    assert_same_rows(
        collect_sorted_rows(joined_df),
        [(*fact, *find_nearest_entry(*fact)) for fact in facts],
    )
