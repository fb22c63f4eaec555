"""Brute-force reference implementations used to verify the distributed algorithms."""

from collections import Counter
from itertools import combinations
from statistics import median


def filter_by_median_rule(values, among=None, factor=3):
    median_value = median(values if among is None else among)
    low, high = sorted((median_value / factor, median_value * factor))
    return [value for value in values if median_value == 0 or low < value < high]


def clean_column(values):
    """Deduplicate an integer column and impute nulls and outliers with the truncated mean of the inliers."""
    non_null = [value for value in values if value is not None]
    inliers = filter_by_median_rule(set(non_null), among=non_null) if non_null else []
    fill_value = int(sum(inliers) / len(inliers)) if inliers else None
    return [value if value in inliers else fill_value for value in set(values)]


def remove_outliers_until_stable(values):
    """Return the number of passes that removed outliers, and the count and median of the remaining values."""
    n_passes = 0
    while values and (inliers := filter_by_median_rule(values)) != values:
        values, n_passes = inliers, n_passes + 1
    return n_passes, len(values), median(values) if values else None


def parse_csv_records(text):
    """Parse CSV text one character at a time, returning each record as a list of fields."""
    records, fields, state = [], [""], "record start"
    text = text.removeprefix("\ufeff")
    for position, character in enumerate(text):
        if state == "quoted":
            state = "quote seen" if character == '"' else "quoted"
            fields[-1] += "" if character == '"' else character
        elif character == '"' and state != "bare":
            fields[-1] += '"' if state == "quote seen" else ""
            state = "quoted"
        elif character == ",":
            fields, state = [*fields, ""], "field start"
        elif character == "\n":
            records += [fields] if state != "record start" else []
            fields, state = [""], "record start"
        elif not text.startswith("\r\n", position):
            fields[-1] += character
            state = "bare"
    return records + ([fields] if state != "record start" else [])


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def suggest_corrections(values):
    """Yield (value, count, suggestion, edit distance) for each rare value."""

    def normalize(text):
        return "".join(
            letter.lower() if letter.isascii() else letter for letter in text.strip(" ")
        )

    counts = Counter(value for value in values if value is not None)
    common = [value for value, n in counts.items() if n * 100 >= len(values)]
    for value in counts.keys() - common:
        candidates = [
            (edit_distance(normalize(value), normalize(other)), -counts[other], other)
            for other in common
        ]
        distance, _, suggestion = min(
            (candidate for candidate in candidates if candidate[0] <= 2),
            default=(None, None, None),
        )
        yield value, counts[value], suggestion, distance


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def file_groups(rows_by_file, min_shared=5):
    pairs = combinations(rows_by_file, 2)
    edges = [
        (src, dst)
        for src, dst in pairs
        if len(set(rows_by_file[src]) & set(rows_by_file[dst])) >= min_shared
    ]
    group_by_file = find_connected_components(rows_by_file, edges)
    sizes = Counter(group_by_file.values())
    return [(file, group, sizes[group]) for file, group in group_by_file.items()]
