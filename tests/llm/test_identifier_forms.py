"""Well-formed identifiers against their plain patterns, on random made-up strings of digits, marks and letters."""

import random
import re

from lotwise.llm.identifiers import formed_identifiers

PLAIN = [re.compile(p) for p in (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")]


def _passes(kind: int, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == 1:
        return all(part.lstrip("0") == "" or len(part.lstrip("0")) < 4 and int(part.lstrip("0")) <= 255 for part in found.split("."))
    if kind == 2:
        luhn = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == 0 or 10 <= len(digits) <= 15


def _plain(text: str):
    return sorted((m.start(), kind, m.end()) for kind, p in enumerate(PLAIN) for m in p.finditer(text) if _passes(kind, m[0]))


def test_forms_equal_their_patterns():
    rng, found = random.Random(6), 0
    parts = ["1", "0", "25", "255", "256", "4111111111111111", "4111-1111 1111 1111", ".", ".", "@", "@", "-", " ", "+", "a", "b.c",
             "(", ")", "é", "%", "+1 212 555 0100", "10.0.0.1", "x@y.z", "\n"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert formed_identifiers(text) == _plain(text), text
        found += len(_plain(text))
    assert found > 10000


def test_very_long_numbers():
    zeros = "0" * 5000
    assert formed_identifiers(f"{zeros}.{zeros}1.2.3") == [(0, 1, 10006)]
    assert formed_identifiers(f"1.2.3.9{zeros}") == []
