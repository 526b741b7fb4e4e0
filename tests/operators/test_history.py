import random
from collections import Counter
from datetime import date, timedelta

from rollcall.operators.history import OPEN_END, find_invalid_versions, build_versions
from tests.support.compare import collect_row_counts, values_of

START = date(2025, 1, 1)
_CHANGE_SCHEMA = "change_id bigint, key int, effective_date date, seats int"
_VERSION_SCHEMA = "key int, valid_from date, valid_to date, is_current boolean"


def _reference_versions(key, initial_seats, changes):
    """Return the expected SCD Type 2 versions for one key by replaying its changes day by day."""
    starts = []
    for day in (START + timedelta(days=offset) for offset in range(40)):
        key_changes = [
            (effective_date, change_id, seats)
            for change_id, change_key, effective_date, seats in changes
            if change_key == key
        ]
        effective_seats = max(
            (change for change in key_changes if change[0] <= day),
            default=(0, 0, initial_seats),
        )[2]
        if not starts or starts[-1][1] != effective_seats:
            starts.append((day, effective_seats))
    ends = [day - timedelta(days=1) for day, _ in starts[1:]] + [OPEN_END]
    return [
        (key, seats, day, end, end == OPEN_END)
        for (day, seats), end in zip(starts, ends, strict=True)
    ]


def test_versions_match_daily_replay(spark):
    rng = random.Random(5)
    base_rows = [(key, rng.choice([10, 20, None])) for key in range(60)]
    changes = [
        (
            change_id,
            rng.randrange(5, 65),
            START + timedelta(days=rng.randrange(-4, 20)),
            rng.choice([10, 20, None]),
        )
        for change_id in range(400)
    ]
    changes_df = spark.createDataFrame(changes + changes[::3], _CHANGE_SCHEMA)
    versions_df = build_versions(
        spark.createDataFrame(base_rows, "key int, seats int"),
        changes_df,
        "key",
        ["seats"],
        START,
    )
    assert collect_row_counts(versions_df) == Counter(
        row
        for key, seats in base_rows
        for row in _reference_versions(key, seats, changes)
    )
    assert find_invalid_versions(versions_df, "key", START).isEmpty()


def test_detects_each_type_of_invalid_history(spark):
    may_31 = date(2025, 5, 31)
    june_1 = date(2025, 6, 1)
    june_2 = date(2025, 6, 2)
    histories = {
        "sound": [(START, may_31, False), (june_1, OPEN_END, True)],
        "gap": [(START, may_31, False), (june_2, OPEN_END, True)],
        "overlap": [(START, june_1, False), (june_1, OPEN_END, True)],
        "two current": [(START, may_31, True), (june_1, OPEN_END, True)],
        "none current": [(START, OPEN_END, False)],
        "starts late": [(june_1, OPEN_END, True)],
        "ends early": [(START, may_31, True)],
        "stored twice": [(START, OPEN_END, True)] * 2,
    }
    rows = [
        (key, *version)
        for key, history in enumerate(histories.values())
        for version in history
    ]
    invalid_keys = values_of(
        find_invalid_versions(
            spark.createDataFrame(rows, _VERSION_SCHEMA), "key", START
        ),
        "key",
    )
    assert [name for key, name in enumerate(histories) if key not in invalid_keys] == [
        "sound"
    ]
