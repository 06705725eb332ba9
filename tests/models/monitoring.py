"""Reference model for histogram quantiles, computed per time step using exact fractions."""

import math
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from fractions import Fraction
from itertools import accumulate, pairwise

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
STEP_INTERVAL = timedelta(seconds=10)


def _bucket_counts(tables):
    samples_by_window = defaultdict(set)
    for s in tables.metric_samples:
        is_bucket = s.metric.endswith("_bucket") and re.fullmatch(
            r"\+Inf|-?[\d.]+", s.label
        )
        if is_bucket and s.value is not None:
            first_step = -((EPOCH - s.ts) // STEP_INTERVAL)
            for step in range(first_step, first_step + 6):
                samples_by_window[s.metric, step, s.label, s.instance].add(
                    (s.ts, Fraction(s.value))
                )
    counts = defaultdict(Counter)
    for (metric, step, label, _), samples in samples_by_window.items():
        for (_, previous), (_, current) in pairwise(sorted(samples)):
            counts[metric, step][float(label)] += (
                current if current < previous else current - previous
            )
    return counts


def histogram_quantile(tables):
    for (metric, step), counts in _bucket_counts(tables).items():
        bounds = [0.0, *sorted(counts)]
        cumulative = [0, *accumulate((counts[bound] for bound in bounds[1:]), max)]
        if bounds[-1] != math.inf or len(counts) < 2 or cumulative[-1] <= 0:
            continue
        quantiles = []
        for percentile in (50, 95, 99):
            rank = cumulative[-1] * Fraction(percentile, 100)
            index = next(
                index for index, total in enumerate(cumulative) if total >= rank
            )
            lower, upper = bounds[index - 1], bounds[index]
            fraction = (rank - cumulative[index - 1]) / (
                cumulative[index] - cumulative[index - 1]
            )
            quantiles.append(
                lower if upper == math.inf else lower + (upper - lower) * fraction
            )
        yield metric, EPOCH + step * STEP_INTERVAL, float(cumulative[-1]), *quantiles
