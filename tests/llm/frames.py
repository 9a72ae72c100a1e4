"""Small document tables with odd rows, built by the tests."""

DOCUMENTS = "doc_id long, text string, source string, kept int, n_words string, text_key int"


def documents(spark, rows):
    """Rows of (id, text) or (id, text, source), with extra columns named like internal ones."""
    full = [(r[0], r[1], r[2] if len(r) > 2 else "web", 1, "x", 2) for r in rows]
    return spark.createDataFrame(full, DOCUMENTS)


def prose(seed: int, words: int) -> str:
    """Made-up prose: words drawn from syllables, a sentence every ten words."""
    import random

    draw = random.Random(seed)
    parts = "ka lo mi re tu sa ven dor pel an shi ro ga ne bu ti wo fa".split()
    out = []
    for i in range(words):
        word = "".join(draw.choice(parts) for _ in range(draw.randint(1, 4)))
        out.append(word + "." if i % 10 == 9 else word)
    return " ".join(out)


def edited(text: str, seed: int, share: float) -> str:
    """The text with a share of its words replaced."""
    import random

    draw = random.Random(seed)
    return " ".join("other" if draw.random() < share else w for w in text.split(" "))
