"""Generators for synthetic prose and for low-quality text that is distinguishable from it."""

_SYLLABLES = [onset + vowel for onset in "bdklmnrst" for vowel in "aeiou"]


def words(rng, num_words):
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_prose(rng, num_words):
    """Generate text with twelve words per sentence and four sentences per line."""
    tokens = words(rng, num_words)
    sentences = [
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 4]) for start in range(0, len(sentences), 4)
    )


def generate_low_quality_text(rng, variant):
    tokens = words(rng, 80)
    return [
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(sorted(tokens[:4] * 20)),
    ][variant % 3]
