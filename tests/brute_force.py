"""Brute-force Python reference implementations of the library's Spark logic."""

import unicodedata
from collections.abc import Callable, Hashable, Iterable


def clean(text: str, separator: str = ";") -> str:
    remaining = text.translate(
        str.maketrans(
            {separator: "|", "\\": r"\\", "\t": r"\t", "\n": r"\n", "\r": r"\r"}
        )
    )
    cleaned = ""
    while remaining:
        if remaining.lstrip(" ").startswith(("(pr", "(Pr")) and ")" in remaining:
            remaining = remaining.partition(")")[2]
        else:
            cleaned = cleaned + remaining[0]
            remaining = remaining[1:]
    return (
        cleaned.rstrip(" ")[:-1].rstrip(" ")
        if cleaned.rstrip(" ").endswith(":")
        else cleaned
    )


def fold(text: str) -> str:
    base_chars = (
        char
        for char in unicodedata.normalize("NFD", text)
        if unicodedata.category(char)[0] != "M"
    )
    return "".join(base_chars).lower().strip(" ")


def edit_distance(left: str, right: str) -> int:
    previous = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        current = [i]
        for j, right_char in enumerate(right):
            current.append(
                min(
                    previous[j] + (left_char != right_char),
                    previous[j + 1] + 1,
                    current[j] + 1,
                )
            )
        previous = current
    return previous[-1]


def connected_components(
    nodes: Iterable[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> list[set]:
    components: list[set] = []
    for node in nodes:
        adjacent = [
            component
            for component in components
            if any(has_edge(node, member) for member in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{node}.union(*adjacent)]
    return components
