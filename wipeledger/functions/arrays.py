"""Array and map expressions that operate within a single row and therefore need no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every item."""
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def distinct_by(items: Column, key: Callable[[Column], Column]) -> Column:
    """Deduplicate an array by key, keeping first occurrences in their original order. Keys must not be null."""

    def deduplicate(array: Column) -> Column:
        first_indices = F.sort_array(
            F.transform(_indices_by_key(array, key), lambda group: group["places"][0])
        )
        return F.when(F.size(array) > 1, _take_indices(array, first_indices)).otherwise(
            array
        )

    return let(items, deduplicate)


def is_first_by(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return a boolean array marking the first occurrence of each key. Keys must not be null."""

    def flag_first(group: Column) -> Column:
        return F.transform(
            group["places"],
            lambda index, rank: F.struct(index, (rank == 0).alias("is_first")),
        )

    def build_mask(array: Column) -> Column:
        sorted_flags = F.sort_array(
            F.flatten(F.transform(_indices_by_key(array, key), flag_first))
        )
        return F.when(F.size(array) == 1, F.array(F.lit(True))).otherwise(
            sorted_flags["is_first"]
        )

    return let(items, build_mask)


def group_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return a map from each non-null key to its items, preserving item order."""

    def build_groups(array: Column) -> Column:
        return F.transform_values(
            F.map_from_entries(_indices_by_key(array, key)),
            lambda _, indices: _take_indices(array, indices),
        )

    return let(items, build_groups)


def _indices_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return each non-null `key` with its item indices (`places`). Sorts the keys to avoid pairwise comparisons."""

    def split_into_groups(keyed: Column) -> Column:
        def build_group(start: Column, end: Column) -> Column:
            indices = F.slice(keyed, start + 1, F.coalesce(end, F.size(keyed)) - start)[
                "place"
            ]
            return F.struct(
                F.get(keyed, start)["key"].alias("key"), indices.alias("places")
            )

        starts = F.transform(
            keyed,
            lambda item, i: F.when(
                ~item["key"].eqNullSafe(F.get(keyed, i - 1)["key"]), i
            ),
        )
        return let(
            F.array_compact(starts),
            lambda offsets: F.zip_with(
                offsets, F.slice(offsets, 2, F.size(offsets)), build_group
            ),
        )

    keyed = F.transform(
        items, lambda item, i: F.struct(key(item).alias("key"), i.alias("place"))
    )
    return let(F.sort_array(keyed), split_into_groups)


def _take_indices(items: Column, indices: Column) -> Column:
    return F.transform(indices, lambda index: F.get(items, index))


def last_value_per_path(entries: Column) -> Column:
    """Convert an array of (path, value) entries to a map, keeping the last value for duplicate paths."""

    def to_map(array: Column) -> Column:
        has_duplicates = F.size(F.array_distinct(array["path"])) < F.size(array)
        last_entries = F.reverse(
            distinct_by(F.reverse(array), lambda entry: entry["path"])
        )
        return F.map_from_entries(F.when(has_duplicates, last_entries).otherwise(array))

    return let(entries, to_map)


def get_matching_labels(**conditions: Column) -> Column:
    """Return an array with the names of the conditions that are true."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )
