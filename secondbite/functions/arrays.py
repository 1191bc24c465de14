"""SQL expressions for statistics over array columns with no null elements.

For small groups, aggregating with ``collect_list`` and summarising the array is much cheaper than
maintaining dozens of counters or a hash map per median. Only collect the non-skewed output of
``operators.skew.split_hot_keys``, whose groups are known to be small.
"""


def length(values: str) -> str:
    """Return the number of elements in the array."""
    return f"size({values})"


def occurrences(values: str, value: int) -> str:
    """Count occurrences of ``value``. Checking membership first avoids most array copies."""
    count_expr = f"size({values}) - size(array_remove({values}, {value}))"
    return f"if(array_contains({values}, {value}), {count_expr}, 0L)"


def median(sorted_values: str) -> str:
    """Return a sorted array's median (mean of the middle two for even sizes), or null if empty."""
    lower_idx = f"shiftright(size({sorted_values}) - 1, 1)"
    upper_idx = f"shiftright(size({sorted_values}), 1)"
    return f"get({sorted_values}, {lower_idx}) * 0.5D + get({sorted_values}, {upper_idx}) * 0.5D"


def top_share(sorted_values: str) -> str:
    """Return the relative frequency of the mode of a sorted array, or null if empty."""
    # The current run is a new maximum if and only if the value `longest` positions back is equal.
    longest_run = f"""aggregate(
        sequence(0, size({sorted_values}) - 1), 0,
        (longest, i) -> if({sorted_values}[i] = {sorted_values}[i - longest], longest + 1, longest))"""
    return f"if(size({sorted_values}) > 0, {longest_run} / size({sorted_values}), NULL)"
