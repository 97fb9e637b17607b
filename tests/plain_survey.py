"""The survey's results computed plainly, row by row in Python, to compare the
Spark operators with.  Every method returns rows as dicts."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

from wavescope.operators.chisquare import ANSWERS
from wavescope.spec import LABELS, MEASURES

WAVES = (2019, 2020, 2022, 2024)
SCOPES = {"population": (), "group": ("BYCOND", "DEMCODE"), "unit": ("LEVEL1ID", "LEVEL2ID", "LEVEL3ID")}


def kind_of(row: dict) -> str | None:
    if row["LEVEL1ID"] == 0:
        if row["BYCOND"] is not None:
            return "group"
        return "population" if row["LEVEL2ID"] == 0 else None
    return "unit" if row["BYCOND"] is None else None


class PlainSurvey:
    def __init__(self, results: list[dict], taxonomy: list[dict]):
        self.n_waves = len({r["SURVEYR"] for r in results})
        self.taxonomy = [t for t in taxonomy if t["LEVEL1ID"] == "00" and t["BYCOND"] is None]
        self.rows = {kind: [] for kind in SCOPES}
        for r in results:
            if (kind := kind_of(r)) is not None:
                cleaned = {m: None if r[m] == 9999 else r[m] for m in MEASURES}
                scope = tuple(r[c] for c in SCOPES[kind])
                keys = {c: r[c] for c in (*SCOPES[kind], "SURVEYR", "QUESTION")}
                self.rows[kind].append({**keys, **cleaned, "scope": scope, "is_scored": cleaned["SCORE100"] is not None})
        for rows in self.rows.values():
            waves = defaultdict(set)
            for r in rows:
                waves[r["scope"], r["QUESTION"]].add(r["SURVEYR"])
            for r in rows:
                r["is_stable"] = r["QUESTION"] is not None and len(waves[r["scope"], r["QUESTION"]]) == self.n_waves

    def theme_map(self) -> list[dict]:
        fields = ("INDICATORID", "SUBINDICATORID", "TITLE_E", "INDICATORENG", "SUBINDICATORENG")
        order = lambda t: [(t[f] is None, t[f] or 0 if f.endswith("ID") else t[f] or "") for f in fields]
        first = {}
        for t in sorted(self.taxonomy, key=order):
            first.setdefault(t["QUESTION"], {f: t[f] for f in ("QUESTION", *fields)})
        return list(first.values())

    def indicator_map(self) -> list[dict]:
        return [dict(zip(LABELS, x, strict=True)) for x in {tuple(t[c] for c in LABELS) for t in self.taxonomy}]

    def spine(self) -> list[dict]:
        return self.rows["population"]

    def analysis(self, kind: str = "population") -> list[dict]:
        themes = {t["QUESTION"]: t for t in self.theme_map()}
        return [{**r, **themes[r["QUESTION"]]} for r in self.rows[kind] if r["QUESTION"] in themes]

    def without_family(self, kind: str = "population") -> list[dict]:
        return [r for r in self.analysis(kind) if not r["QUESTION"].startswith("Q73")]

    def fully_scored(self, kind: str = "population") -> set[tuple]:
        scored = Counter((r["scope"], r["QUESTION"]) for r in self.analysis(kind) if r["is_stable"] and r["is_scored"])
        return {key for key, n in scored.items() if n == 4}

    def eligible(self, kind: str = "population") -> list[dict]:
        keep = self.fully_scored(kind)
        return [r for r in self.without_family(kind) if (r["scope"], r["QUESTION"]) in keep]

    def _scoped(self, kind: str, scope: tuple) -> dict:
        return dict(zip(SCOPES[kind], scope, strict=True))

    def theme_scores(self, kind: str = "population") -> list[dict]:
        scores = defaultdict(list)
        for r in self.eligible(kind):
            scores[r["scope"], (r["SURVEYR"], *(r[c] for c in LABELS))] += [r["SCORE100"]] if r["is_scored"] else []
        return [
            {**self._scoped(kind, scope), **dict(zip(("SURVEYR", *LABELS), key, strict=True)), "mean_score": sum(s) / len(s) if s else None}
            for (scope, key), s in scores.items()
        ]

    def score_vectors(self, kind: str = "population") -> list[dict]:
        found = defaultdict(lambda: {w: [] for w in WAVES})
        for r in self.eligible(kind):
            if r["is_scored"] and r["SURVEYR"] in WAVES:
                found[r["scope"], r["QUESTION"]][r["SURVEYR"]].append(float(r["SCORE100"]))
        return [
            {**self._scoped(kind, scope), "scope": scope, "QUESTION": q, "scores": [s[0] for s in v.values()]}
            for (scope, q), v in found.items() if all(len(s) == 1 for s in v.values())
        ]

    def pairs(self, kind: str = "population") -> list[dict]:
        by_scope = defaultdict(list)
        for v in self.score_vectors(kind):
            by_scope[v["scope"]].append(v)
        found = []
        for scope, vectors in by_scope.items():
            for a, b in itertools.combinations(sorted(vectors, key=lambda v: v["QUESTION"]), 2):
                x, y = ([s - sum(v["scores"]) / 4 for s in v["scores"]] for v in (a, b))
                size = math.sqrt(sum(s * s for s in x) * sum(s * s for s in y))
                r = max(-1.0, min(1.0, sum(s * t for s, t in zip(x, y, strict=True)) / size)) if size else None
                found.append({
                    **self._scoped(kind, scope), "question_a": a["QUESTION"], "question_b": b["QUESTION"],
                    "v_a": a["scores"], "v_b": b["scores"], "pearson_r": r, "p_value": None if r is None else 1 - abs(r),
                })
        return found

    def counts(self, r: dict) -> list[int | None]:
        return [None if r[a] is None or r["ANSCOUNT"] is None else round(r[a] / 100 * r["ANSCOUNT"]) for a in ANSWERS]

    def reconstructed(self) -> list[dict]:
        counted = [(r, self.counts(r)) for r in self.analysis()]
        return [{"SURVEYR": r["SURVEYR"], "QUESTION": r["QUESTION"], "counts": c, "n_total": None if None in c else sum(c)} for r, c in counted]

    def labels(self) -> list[dict]:
        found = {r["QUESTION"]: r for r in self.eligible()}
        return [{"QUESTION": q, "INDICATORENG": r["INDICATORENG"] or "", "SUBINDICATORENG": r["SUBINDICATORENG"] or ""} for q, r in found.items()]

    def shifts(self, kind: str = "population") -> list[dict]:
        found, rows = [], defaultdict(lambda: {2019: [], 2024: []})
        for r in self.eligible(kind):
            if r["SURVEYR"] in (2019, 2024):
                rows[r["scope"], r["QUESTION"]][r["SURVEYR"]].append(r)
        for (scope, question), waves in rows.items():
            if any(len(w) != 1 for w in waves.values()):
                continue
            a, b = (self.counts(w[0]) for w in waves.values())
            if None in a + b or min(a + b) < 0 or not sum(a) or not sum(b) or not all(x + y for x, y in zip(a, b, strict=True)):
                continue
            chi2 = 0.0
            for row in (a, b):
                for x, column in zip(row, map(sum, zip(a, b, strict=True)), strict=True):
                    expected = sum(row) * column / (sum(a) + sum(b))
                    chi2 += (x - expected) ** 2 / expected
            p = math.exp(-chi2 / 2) * (1 + chi2 / 2)
            one = waves[2019][0]
            found.append({
                **self._scoped(kind, scope), "QUESTION": question, "INDICATORENG": one["INDICATORENG"], "SUBINDICATORENG": one["SUBINDICATORENG"],
                "chi2": chi2, "p_value": 0.0 if p < 1e-308 else p, "dof": 4, "significant": p < 0.05,
            })
        return found

    def coverage(self, kind: str) -> list[dict]:
        scopes = defaultdict(list)
        for r in self.rows[kind]:
            scopes[r["scope"]].append(r)
        distinct = lambda rows, flag: len({r["QUESTION"] for r in rows if r[flag] and r["QUESTION"] is not None})
        return [
            {**self._scoped(kind, s), "n_rows": len(r), "n_scored": distinct(r, "is_scored"), "n_stable": distinct(r, "is_stable")}
            for s, r in scopes.items()
        ]

    def unmapped(self) -> list[dict]:
        mapped, waves = {t["QUESTION"] for t in self.theme_map()}, defaultdict(list)
        for r in self.spine():
            if r["QUESTION"] not in mapped:
                waves[r["QUESTION"]].append(r["SURVEYR"])
        return [{"QUESTION": q, "n_rows": len(w), "n_waves": len(set(w))} for q, w in waves.items()]

    def gaps(self) -> list[dict]:
        whole = defaultdict(list)
        for s in self.theme_scores():
            whole[s["SURVEYR"], s["SUBINDICATORID"]].append(s["mean_score"])
        return [
            {**g, "group_score": g["mean_score"], "population_score": p, "gap": None if None in (p, g["mean_score"]) else g["mean_score"] - p}
            for g in self.theme_scores("group") if g["SUBINDICATORID"] is not None for p in whole[g["SURVEYR"], g["SUBINDICATORID"]]
        ]

    def overview(self, kind: str) -> list[dict]:
        found = defaultdict(list)
        for s in self.theme_scores(kind):
            for m in self.indicator_map():
                if s["SUBINDICATORID"] is not None and m["SUBINDICATORID"] == s["SUBINDICATORID"]:
                    scope = tuple(s[c] for c in SCOPES[kind])
                    found[scope, s["SURVEYR"], m["INDICATORID"], m["INDICATORENG"]] += [] if s["mean_score"] is None else [s["mean_score"]]
        return [
            {**self._scoped(kind, scope), "SURVEYR": w, "INDICATORID": i, "theme": t, "avg_score": sum(s) / len(s) if s else None}
            for (scope, w, i, t), s in found.items()
        ]
