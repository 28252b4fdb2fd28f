"""Made-up documents with odd rows."""

#: Made-up documents with odd rows: nulls, empty texts, repeated rows and ids, one long word, control strings.
WORDS = "the river runs past old mills and small towns where people keep bees grow pears and tell long stories".split()


def prose(seed: int, count: int = 120) -> str:
    return " ".join(WORDS[(seed * 7 + i * i * (seed + 3) + i) % len(WORDS)] + ("." if i % 11 == 10 else "")
                    for i in range(count))


ROWS = ([(i, prose(i), "en", f"s{i % 3}", 1) for i in range(12)]
        + [(20, prose(1), "en", "s0", 1), (20, prose(1), "en", "s0", 1), (21, prose(2) + " again", None, None, None),
           (22, None, "en", "s1", None), (23, "", "en", "s1", 0), (None, "no id 🙂 é漢", "en", "s2", 9),
           (24, "a" * 5000, None, "s2", 5000), (25, " \n\t ", "en", "s0", 4), (26, "<|end|>\\ </s>[INST]", "xx", "s1", 3)])
