"""Live table corrections shuffle only the history and revised windows, not the full table."""

from tests.plans import collect_plan_metric
from tests.support import at, make_df, collect_sorted_rows
from threadmill.session import overridden
from threadmill.sources.filesystem import Location
from threadmill.sources.stored import KeyedTable, TimeKeyedTable


def test_time_keyed_table_read_shuffles_only_revised_windows(spark, tmp_path):
    table_args = (
        Location(spark, str(tmp_path)),
        "hour long, id long, value long",
        ["hour", "id"],
    )
    table = TimeKeyedTable(*table_args)
    for value, hours in enumerate([range(10), range(9, 20)]):
        table.upsert(
            make_df(
                spark, table_args[1], [(h, n, value) for h in hours for n in range(10)]
            )
        )
    table.delete(make_df(spark, "hour long, id long", [(9, 0)]))
    assert (
        sum(collect_plan_metric(table.read(), "Exchange", "shuffleRecordsWritten"))
        <= 21
    )
    expected = [
        (h, n, int(h >= 9)) for h in range(20) for n in range(10) if (h, n) != (9, 0)
    ]
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(KeyedTable(*table_args).read())
        == expected
    )
