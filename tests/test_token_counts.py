"""Term counts against plain-Python counts."""

import random
from collections import Counter

from reviewlab.operators.token_counts import sequence_counts


def test_counts_equal_plain_python_in_every_group(spark):
    rng = random.Random(3)
    docs = [(rng.choice([0, 1, None]), rng.choice(["a", None]), [rng.choice(["x", "y", "é", ""]) for _ in range(rng.randrange(6))]) for _ in range(200)]
    docs += [(1, "a", None)]
    table = spark.createDataFrame(docs, "part int, kind string, tokens array<string>").repartition(3)
    for names in (["term"], ["first", "second"]):
        n, docs_with = Counter(), Counter()
        for part, kind, tokens in docs:
            runs = list(zip(*[(tokens or [])[i:] for i in range(len(names))]))
            n.update((part, kind, *run) for run in runs)
            docs_with.update((part, kind, *run) for run in set(runs))
        found = {tuple(r[:-2]): (r["doc_freq"], r["total_count"]) for r in sequence_counts(table, "tokens", ["part", "kind"], names).collect()}
        assert found == {run: (docs_with[run], times) for run, times in n.items()}
