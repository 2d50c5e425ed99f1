"""Language identification: first the family, then the language within it."""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lawtrail.llm.batches import map_lists
from lawtrail.llm.labelled import fold, sample_labelled

#: Families of closely related languages; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr"),
}
FEATURES = 4096
UNDETERMINED = "und"
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 32 for b in range(256)], np.uint32)


def features(texts: list[str]) -> np.ndarray:
    """Shares of hashed one-, two- and three-byte strings of letters, square-rooted, one row per text."""
    out = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in zip(out, texts):
        b = _LOWER[np.frombuffer(f" {text} ".encode(), np.uint8)]
        three = (b[:-2] * 0x9E3779B1 + b[1:-1] * 0x85EBCA77 + b[2:] * 0xC2B2AE3D) >> 20
        two = (b[:-1] * 0x27D4EB2F + b[1:] * 0x165667B1) >> 20
        n = np.bincount(three, minlength=FEATURES) + np.bincount(two, minlength=FEATURES) + np.bincount(b, minlength=FEATURES)
        row[:] = np.sqrt(n / n.sum())
    return out


def separating_line(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-3, steps: int = 200) -> np.ndarray:
    """Weights (bias last) of a linear support vector machine: squared hinge loss, accelerated gradient descent."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    sign = np.where(positive, 1.0, -1.0).astype(x.dtype)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(x.dtype)
    w = look = np.zeros(x.shape[1], x.dtype)
    for t in range(steps):
        slack = np.maximum(0, 1 - sign * (x @ look))
        step = look - 0.2 * (penalty * look - 2 * ((share * sign * slack) @ x))
        look = step + t / (t + 3) * (step - w)
        w = step
    return w


@dataclass
class LanguageModel:
    """One machine per family against the rest, and one per pair of languages within a family."""

    families: dict[str, list[str]] = field(default_factory=dict)
    family_lines: dict[str, np.ndarray] = field(default_factory=dict)
    pair_lines: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        known = [i for i, t in enumerate(texts) if t and any(c.isalpha() for c in t)]
        if not known or not self.families:
            return names, scores
        x = features([texts[i] for i in known])
        x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
        family_names = list(self.families)
        margins = np.stack([x @ self.family_lines[f] for f in family_names], axis=1)
        pairs = {p: x @ line for p, line in self.pair_lines.items()}
        for k, i in enumerate(known):
            best = int(margins[k].argmax())
            languages = self.families[family_names[best]]
            votes = dict.fromkeys(languages, 0.0)
            for a, b in combinations(languages, 2):
                votes[a] += float(pairs[a, b][k])
                votes[b] -= float(pairs[a, b][k])
            name = max(languages, key=votes.__getitem__)
            margin = min(float(margins[k, best]), votes[name] if len(languages) > 1 else 9.0)
            names[i], scores[i] = name, float(1 / (1 + np.exp(-2 * margin)))
        return names, scores


def fit_language_model(docs: DataFrame, per_language: int = 1_000) -> LanguageModel:
    """Fit on about ``per_language`` documents of each language (columns doc_id, text, lang).

    Rows without a language or a letter are skipped; without any, nothing can be
    determined later.
    """
    sample, _ = sample_labelled(docs.select("doc_id", "text", "lang"), "lang", per_language)
    rows = sorted((lang, t) for t, lang in sample.select("text", "lang").toLocalIterator() if t and any(map(str.isalpha, t)))
    if not rows:
        return LanguageModel()
    langs = np.array([r[0] for r in rows])
    x = features([r[1] for r in rows])
    family_of = {lang: family for family, members in FAMILIES.items() for lang in members}
    model = LanguageModel()
    for lang in sorted(set(langs.tolist())):
        model.families.setdefault(family_of.get(lang, lang), []).append(lang)
    of_row = np.array([family_of.get(lang, lang) for lang in langs])
    model.family_lines = {f: separating_line(x, of_row == f) for f in model.families}
    for languages in model.families.values():
        for a, b in combinations(languages, 2):
            both = (langs == a) | (langs == b)
            model.pair_lines[a, b] = separating_line(x[both], langs[both] == a)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every whole text.

    Null texts and texts without a letter are ``und`` with score 0. Repeated rows are
    each answered; columns other than doc_id and text are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def setup():
        return lambda ids, texts: (ids, *shared.value.predict(texts))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_lists(docs.select("doc_id", "text"), setup, f"doc_id {id_type}, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of the documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = identify_languages(docs, fit_language_model(docs.where(fold(3) != 1)))
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")
