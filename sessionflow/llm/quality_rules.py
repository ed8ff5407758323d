"""Line-level quality filtering: remove non-prose lines, then accept or reject each document."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm import arrays
from sessionflow.llm.arrays import offsets_to_segment_ids, sum_segments, to_numpy
from sessionflow.llm.corpus import prepare_corpus, with_input_columns

RULES = ("punctuation", "symbols", "shouting", "navigation", "boilerplate")
_BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_LINE_COUNT_COLUMNS = (
    *(f"n_{rule}_lines" for rule in RULES),
    "n_removed_lines",
    "removed_chars",
)
_COUNT_COLUMNS = (*_BASE_COUNT_COLUMNS, *_LINE_COUNT_COLUMNS)
_BATCH_BYTES = 1024**2
_REPEAT_WINDOW_WORDS = 5
_SYMBOLS = b"#*$%&|<>"
# Sentence-ending punctuation or a colon, followed by any closing quotes and brackets.
_SENTENCE_END_PATTERN = r"""[.!?:…。！？؟।]["'”’»」』)\]]*"""
_MENU_SEPARATORS = ("|", ">", "»", "›", "·", "•", "/", "::")
# Length range of hard-wrapped lines, in characters.
_MIN_WRAP, _MAX_WRAP = 35, 100
# The following patterns match common web page text in English, German, French and Spanish.
_MENU_ENTRIES = (
    "home|menu|next|previous|log in|sign in|sign up|read more|back to top|skip to content",
    "startseite|menü|weiter|zurück|anmelden|registrieren|weiterlesen|nach oben",
    "accueil|suivant|précédent|connexion|s['’]inscrire|lire la suite|haut de page",
    "inicio|menú|siguiente|anterior|iniciar sesión|registrarse|leer más|volver arriba",
)
# Legal phrases, which can also appear in ordinary prose.
_LEGAL_PHRASES = (
    "all rights reserved|(cookie|privacy) policy|terms (of (service|use)|and conditions)",
    "alle rechte vorbehalten|datenschutz(erklärung)?|nutzungsbedingungen|impressum",
    "tous droits réservés|politique de confidentialité|conditions d.utilisation|mentions légales",
    "todos los derechos reservados|política de (cookies|privacidad)|términos de uso|aviso legal",
)
# Prefixes that mark the rest of the sentence as boilerplate.
_NOTICE_PREFIXES = (
    r"(copyright )?©|(copyright|\(c\)|copyright \(c\)) \d{4}|lorem ipsum",
    "(this (web)?site uses|we use) cookies|(please )?enable javascript|subscribe to our newsletter",
    "(diese (web)?(seite|site) verwendet|wir verwenden) cookies|(bitte )?aktivieren sie javascript",
    "(ce site utilise|nous utilisons) des cookies|veuillez activer javascript",
    "(este sitio (web )?utiliza|utilizamos) cookies|(por favor,? )?habilite javascript",
)
_NOTICES = (*_LEGAL_PHRASES, *(f"({prefixes})[^.!?]*" for prefixes in _NOTICE_PREFIXES))


def _count_bytes(lines: pa.Array, target_bytes: bytes) -> np.ndarray:
    data, offsets = arrays.flatten_bytes(lines)
    is_target = np.zeros(256, bool)
    is_target[list(target_bytes)] = True
    return np.diff(np.flatnonzero(is_target[data]).searchsorted(offsets))


def _matches(lines: pa.Array, pattern: str) -> np.ndarray:
    return to_numpy(pc.match_substring_regex(lines, pattern, ignore_case=True))


def _mostly_matches(lines: pa.Array, pattern: str) -> np.ndarray:
    """Flag lines where the pattern covers more than half of the alphanumeric characters."""

    def count_alphanumeric(texts: pa.Array) -> np.ndarray:
        return pc.utf8_length(
            pc.replace_substring_regex(texts, r"[^\pL\pN]+", "")
        ).to_numpy()

    mask = _matches(lines, pattern)
    if len(matching := lines.filter(mask)):
        remainder = pc.replace_substring_regex(matching, f"(?i){pattern}", "")
        mask[np.flatnonzero(mask)] = 2 * count_alphanumeric(
            remainder
        ) < count_alphanumeric(matching)
    return mask


def _dictionary_encode(strings: pa.Array) -> np.ndarray:
    return strings.dictionary_encode().indices.to_numpy()


def _is_duplicate_line(lines: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Flag lines that duplicate an earlier line in the same document."""
    is_duplicate = np.ones(len(lines), bool)
    _, first_indices = np.unique(
        offsets_to_segment_ids(offsets) * len(lines) + _dictionary_encode(lines),
        return_index=True,
    )
    is_duplicate[first_indices] = False
    return is_duplicate


def _in_repeated_window(words: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Flag words in an n-gram that repeats within its document, comparing n-grams word by word."""
    codes = _dictionary_encode(words)
    starts = np.flatnonzero(arrays.window_start_mask(offsets, _REPEAT_WINDOW_WORDS))
    groups = offsets_to_segment_ids(offsets)[starts]
    for position in range(_REPEAT_WINDOW_WORDS):
        keys, starts = arrays.sort_pairs(
            groups * len(words) + codes[starts + position], starts
        )
        is_run_start = arrays.run_start_mask(keys)
        tied = ~(is_run_start & np.roll(is_run_start, -1))
        groups = np.cumsum(is_run_start)[tied]
        starts = starts[tied]
    covered = np.zeros(len(words), bool)
    for position in range(_REPEAT_WINDOW_WORDS):
        covered[starts + position] = True
    return covered


@dataclass(frozen=True)
class QualityRules:
    """Rules and thresholds for removing lines and rejecting documents.

    A line with at least one word is removed if it fails any of these rules:

    - ``punctuation``: it lacks terminal punctuation. Truncated paragraphs (at least
      ``paragraph_words`` words, containing a sentence boundary) are exempt, as are hard-wrapped
      lines that continue into a line that passes this rule.
    - ``symbols``: it has at least three markup symbols or exclamation marks, and they exceed
      ``max_symbol_share`` of its word characters.
    - ``shouting``: it has at least ``shouting_words`` words and is all uppercase.
    - ``navigation``: it is a menu entry or a delimited list of short entries.
    - ``boilerplate``: it has at most ``notice_words`` words, and the ``notices`` regex patterns
      cover most of it.

    A document fails the base check if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of its words are in repeated 5-grams. Otherwise it is rejected if the
    removed lines account for more than ``max_removed_share`` of its word characters.
    """

    paragraph_words: int = 10
    max_symbol_share: float = 0.1
    shouting_words: int = 5
    notice_words: int = 30
    notices: tuple[str, ...] = _NOTICES
    min_words: int = 10
    max_repeat_percent: int = 20
    max_removed_share: float = 0.3

    def _unpunctuated(
        self,
        lines: pa.Array,
        line_offsets: np.ndarray,
        n_words: np.ndarray,
        fails_other_rule: np.ndarray,
    ) -> np.ndarray:
        """Flag lines that neither end a sentence nor wrap into a line that does."""
        is_paragraph = (n_words >= self.paragraph_words) & _matches(
            lines, rf"{_SENTENCE_END_PATTERN}\s"
        )
        is_punctuated = is_paragraph | _matches(
            lines, rf"{_SENTENCE_END_PATTERN}[\s\v]*$"
        )
        widths = pc.utf8_length(lines).to_numpy()
        is_wrap_candidate = (n_words > 0) & (widths <= _MAX_WRAP) & ~fails_other_rule
        is_wrapped = (
            ~is_punctuated
            & is_wrap_candidate
            & (widths >= _MIN_WRAP)
            & np.roll(is_wrap_candidate, -1)
        )
        is_wrapped[line_offsets[1:] - 1] = False
        block_ends = np.flatnonzero(~is_wrapped)
        return ~is_punctuated[
            block_ends[block_ends.searchsorted(np.arange(len(lines)))]
        ]

    def _failures(
        self,
        lines: pa.Array,
        line_offsets: np.ndarray,
        n_words: np.ndarray,
        n_chars: np.ndarray,
        n_separators: np.ndarray,
    ) -> dict[str, np.ndarray]:
        n_symbols = _count_bytes(lines, _SYMBOLS + b"!")
        short_lines = pc.if_else(pa.array(n_words <= self.notice_words), lines, "")
        is_menu_entry = _matches(
            short_lines, rf"^[^\pL\pN]*({'|'.join(_MENU_ENTRIES)})[^\pL\pN]*$"
        )
        failures = {
            "symbols": (n_symbols >= 3) & (n_symbols > self.max_symbol_share * n_chars),
            "shouting": (n_words >= self.shouting_words)
            & to_numpy(pc.utf8_is_upper(lines)),
            "navigation": is_menu_entry
            | (n_separators >= 2) & (4 * n_separators >= n_words),
            "boilerplate": _mostly_matches(short_lines, "|".join(self.notices)),
        }
        fails_other_rule = np.logical_or.reduce(list(failures.values()))
        failures["punctuation"] = self._unpunctuated(
            lines, line_offsets, n_words, fails_other_rule
        )
        return {rule: failed & (n_words > 0) for rule, failed in failures.items()}

    def _inspect_slice(self, texts: pa.Array) -> pa.StructArray:
        lines, line_offsets = arrays.flatten_lists(pc.split_pattern(texts, "\n"))
        words, word_offsets = arrays.split_words(lines)
        n_words = np.diff(word_offsets)
        n_chars = sum_segments(pc.utf8_length(words).to_numpy(), word_offsets)
        n_separators = sum_segments(
            to_numpy(pc.is_in(words, pa.array(_MENU_SEPARATORS))), word_offsets
        )
        failures = self._failures(lines, line_offsets, n_words, n_chars, n_separators)
        is_removed = np.logical_or.reduce(list(failures.values()))
        is_repeated = _in_repeated_window(words, word_offsets[line_offsets])
        line_metrics = {
            "n_words": n_words,
            "word_chars": n_chars,
            "n_symbols": _count_bytes(lines, _SYMBOLS),
            "n_dup_lines": _is_duplicate_line(lines, line_offsets) & (n_words > 0),
            "n_repeat_words": sum_segments(is_repeated, word_offsets),
            **{f"n_{rule}_lines": failed for rule, failed in failures.items()},
            "n_removed_lines": is_removed,
            "removed_chars": n_chars * is_removed,
        }
        counts = [
            pa.array(sum_segments(line_metrics[name], line_offsets))
            for name in _COUNT_COLUMNS
        ]
        retained_lines = pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(~is_removed)[line_offsets],
            lines.filter(~is_removed),
        )
        return pa.StructArray.from_arrays(
            [*counts, pc.binary_join(retained_lines, "\n")], [*_COUNT_COLUMNS, "text"]
        )

    def inspect(self, texts: pa.Array) -> pa.Array:
        """Return each document's quality metrics and its text with failing lines removed."""
        chunks = (
            texts[rows].cast(pa.string())
            for rows in arrays.slice_by_bytes(texts, _BATCH_BYTES)
        )
        return pa.concat_arrays(list(map(self._inspect_slice, chunks)))


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Clean each document and flag whether it passes the quality rules, without a shuffle.

    Returns the input columns with the cleaned ``text``, plus metrics for the original text:
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, failed line
    counts per rule, ``n_removed_lines``, ``removed_chars``, ``base_failed`` and ``kept``.

    Null or empty text has no words, so it is rejected and its cleaned text is empty. Each row is
    evaluated independently on its full text, regardless of length, so null ids, ties and duplicate
    rows have no effect. Other columns are passed through, and empty input gives an empty result.
    """

    def inspect(texts: pa.Array) -> pa.Array:
        return rules.inspect(texts)

    schema = ", ".join([*(f"{name} long" for name in _COUNT_COLUMNS), "text string"])
    # Mark the UDF nondeterministic so that filtering on its result does not make Spark run it twice.
    report = F.arrow_udf(inspect, schema).asNondeterministic()("text")
    report_cols = {name: F.col("report")[name] for name in (*_COUNT_COLUMNS, "text")}
    is_repetitive = (
        100 * report_cols["n_repeat_words"]
        > rules.max_repeat_percent * report_cols["n_words"]
    )
    base_failed = (report_cols["n_words"] < rules.min_words) | is_repetitive
    is_mostly_prose = (
        report_cols["removed_chars"]
        <= rules.max_removed_share * report_cols["word_chars"]
    )
    return with_input_columns(
        prepare_corpus(docs).select("row", report.alias("report")),
        **report_cols,
        base_failed=base_failed,
        kept=~base_failed & is_mostly_prose,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed line counts per rule and pass/fail flags."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return apply_quality_rules(docs).select(
        "doc_id", *_BASE_COUNT_COLUMNS, "base_failed", "kept", *_LINE_COUNT_COLUMNS
    )
