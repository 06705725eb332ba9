"""Random sampling helpers for generating test rows and text."""


def row(rng, **choices):
    """Return a dict with one randomly chosen value for each field."""
    return {name: rng.choice(values) for name, values in choices.items()}


def some(rng, values, most, least=0):
    """Sample between `least` and `most` values with replacement."""
    return rng.choices(values, k=rng.randint(least, most))


def with_duplicates(rng, rows):
    """Return the rows plus duplicates of 10% of them and many copies of one random row."""
    return (
        rows + rng.sample(rows, len(rows) // 10) + [rng.choice(rows)] * (len(rows) // 4)
    )
