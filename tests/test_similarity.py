from itertools import combinations
from random import Random

import pytest

from tablewright.operators.similarity import find_similar_pairs
from tests.support import assert_rows_equal, create_df

SCHEMA = "id bigint, grp string, text string"


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize(
    ("max_edits", "bucket_limit"), [(2, 1000), (2, 3), (1, 3), (0, 3), (3, 20)]
)
def test_finds_all_similar_pairs_regardless_of_bucket_splits(
    spark, max_edits, bucket_limit
):
    rng = Random(3)

    def generate_text() -> str:
        letters = "".join(rng.choices("ab𠮷", k=rng.randint(0, 7)))
        return rng.choice([letters, letters + "trading", "van" + letters])

    rows = [
        (key, rng.choice(["x", "x", "x", "y"]), generate_text()) for key in range(260)
    ]
    expected = [
        (left[0], right[0], left[1], distance)
        for left, right in combinations(rows, 2)
        if left[1] == right[1]
        and (distance := edit_distance(left[2], right[2])) <= max_edits
    ]
    df = create_df(
        spark, [*rows, (-1, None, "ab"), (-2, None, "ab"), (-3, "x", None)], SCHEMA
    )
    assert_rows_equal(
        find_similar_pairs(df, ["grp"], "id", "text", max_edits, bucket_limit), expected
    )


def test_skewed_text_spanning_multiple_tiles_emits_each_pair_once(spark):
    rows = [(key, "x", "same" if key < 1100 else "some") for key in range(1103)]
    pairs_df = find_similar_pairs(
        create_df(spark, rows, SCHEMA), ["grp"], "id", "text", 2
    ).filter("left_id < right_id")
    assert (
        pairs_df.count()
        == pairs_df.select("left_id", "right_id").distinct().count()
        == 1103 * 1102 // 2
    )
