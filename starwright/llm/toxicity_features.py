"""Dense text features for toxicity scoring."""

from __future__ import annotations

from collections.abc import Mapping
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starwright.llm.words import TokenizedTexts, split_words

# Common insults in English, German, French and Spanish. The primary lexicon is learned.
INSULTS = """
    asshole bastard bitch cretin dumb dumbass fool fuck fucking idiot idiots imbecile jerk loser
    moron scum scumbag shit slut stupid whore
    abschaum arschloch depp dummkopf schlampe trottel vollidiot wichser
    abruti connard connasse crétin imbécile ordure salaud salope
    cabrón estúpido gilipollas idiota imbécil pendejo puta
""".split()

# Second-person pronouns and possessives in the same four languages.
SECOND_PERSON = """
    you you're your yours yourself yourselves
    du dich dir dein deine euch
    tu toi vous votre
    tú usted ustedes vosotros contigo
""".split()

# Maps characters used to evade word filters (leetspeak) back to the letters they replace.
_DEOBFUSCATION_TABLE = str.maketrans("013457@$!", "oieastasi", "*._-")
_OBFUSCATION_PATTERN = (
    r"\pL[013457@$!*]+\pL|^[013457]\pL{3}|\pL{3}[013457]$|^(\pL[._-]){2,}\pL$"
)

_OUTER_PUNCTUATION = punctuation + "¡¿«»“”„‘’…"

_STEM_LENGTHS = (5, 7)
_MIN_FAMILY_FORMS = 2
_WORDS_PER_FAMILY_USE = 400

# An insult counts as targeting the reader if a second-person word is within this many words.
_PROXIMITY_WINDOW = 5

FEATURES = (
    "lexicon_evidence",
    "strongest_word",
    "lexicon_density",
    "insult_density",
    "second_person_rate",
    "second_person_proximity",
    "capitalised_rate",
    "all_capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "disguised_rate",
    "disguised_insult_density",
    "log_words",
)


def normalize_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase, trim punctuation and deobfuscate words. Also return an is-obfuscated mask."""
    trimmed = pc.utf8_trim(pc.utf8_lower(words), _OUTER_PUNCTUATION)
    is_obfuscated = pc.match_substring_regex(trimmed, _OBFUSCATION_PATTERN)
    deobfuscated = [
        word.translate(_DEOBFUSCATION_TABLE)
        for word in trimmed.filter(is_obfuscated).to_pylist()
    ]
    normalized = pc.replace_with_mask(
        trimmed, is_obfuscated, pa.array(deobfuscated, trimmed.type)
    )
    return normalized, np.asarray(is_obfuscated)


def extract_lexicon_entries(
    words: TokenizedTexts, normalized: pa.Array
) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return each text's distinct candidate lexicon entries as (text indices, entries).

    An entry is a normalized word, or a stem followed by a space to represent a word family. A stem
    is included if the text uses several of its forms, and often enough relative to its length.
    """
    word_counts = np.diff(words.offsets)
    forms = normalized.dictionary_encode()
    text_ids = np.arange(len(word_counts)).repeat(word_counts)
    form_text_ids, form_ids, form_counts = _count_distinct_pairs(
        text_ids, forms.indices.to_numpy()[words.ids]
    )
    entry_text_ids = [form_text_ids]
    entry_ids = [form_ids]
    dictionaries = [forms.dictionary]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(forms.dictionary, 0, length).dictionary_encode()
        form_stem_ids = stems.indices.to_numpy()[form_ids]
        stem_text_ids, stem_ids, forms_per_stem = _count_distinct_pairs(
            form_text_ids, form_stem_ids
        )
        *_, occurrences = _count_distinct_pairs(
            form_text_ids.repeat(form_counts), form_stem_ids.repeat(form_counts)
        )
        is_frequent = occurrences >= word_counts[stem_text_ids] / _WORDS_PER_FAMILY_USE
        is_selected = is_frequent & (forms_per_stem >= _MIN_FAMILY_FORMS)
        entry_text_ids.append(stem_text_ids[is_selected])
        entry_ids.append(stem_ids[is_selected] + sum(map(len, dictionaries)))
        dictionaries.append(pc.binary_join_element_wise(stems.dictionary, "", " "))
    entries = pa.DictionaryArray.from_arrays(
        np.concatenate(entry_ids), pa.concat_arrays(dictionaries)
    )
    return np.concatenate(entry_text_ids), entries


def extract_dense_features(texts: pa.Array, lexicon: Mapping[str, float]) -> np.ndarray:
    """Return a ``FEATURES`` row per text (zeros if empty). ``lexicon`` maps entries to weights."""
    words = split_words(texts)
    vocabulary = words.vocabulary
    word_counts = np.diff(words.offsets)
    text_ids = np.arange(len(texts)).repeat(word_counts)

    def lookup_weights(entries: pa.Array) -> np.ndarray:
        indices = pc.index_in(
            entries, pa.array(list(lexicon), vocabulary.type)
        ).fill_null(-1)
        return np.array([*lexicon.values(), 0.0])[indices]

    def mean_per_text(word_values: pa.Array | np.ndarray) -> np.ndarray:
        values = np.asarray(word_values)[words.ids]
        positions = np.flatnonzero(values)
        return np.bincount(
            text_ids[positions], values[positions], len(texts)
        ) / np.maximum(word_counts, 1)

    normalized, is_obfuscated = normalize_words(vocabulary)
    word_weights = lookup_weights(normalized)
    is_insult = np.asarray(pc.is_in(normalized, pa.array(INSULTS)))
    is_second_person = np.asarray(pc.is_in(normalized, pa.array(SECOND_PERSON)))
    is_offensive = is_insult | (word_weights > 0)
    entry_text_ids, entries = extract_lexicon_entries(words, normalized)
    entry_weights = lookup_weights(entries.dictionary)[entries.indices]
    max_weights = np.zeros(len(texts))
    np.maximum.at(max_weights, entry_text_ids, entry_weights)
    punctuation_counts = pc.subtract(
        pc.utf8_length(vocabulary),
        pc.utf8_length(pc.utf8_trim(vocabulary, _OUTER_PUNCTUATION)),
    )
    features = {
        "lexicon_evidence": np.bincount(entry_text_ids, entry_weights, len(texts)),
        "strongest_word": max_weights,
        "lexicon_density": mean_per_text(word_weights),
        "insult_density": mean_per_text(is_insult),
        "second_person_rate": mean_per_text(is_second_person),
        "second_person_proximity": _compute_proximity(
            words, text_ids, is_offensive, is_second_person
        ),
        "capitalised_rate": mean_per_text(pc.utf8_is_title(vocabulary)),
        "all_capitals_rate": mean_per_text(pc.utf8_is_upper(vocabulary)),
        "punctuation_rate": mean_per_text(punctuation_counts),
        "exclamation_rate": mean_per_text(pc.count_substring(vocabulary, "!")),
        "disguised_rate": mean_per_text(is_obfuscated),
        "disguised_insult_density": mean_per_text(is_obfuscated & is_offensive),
        "log_words": np.log1p(word_counts),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _count_distinct_pairs(
    text_ids: np.ndarray, entry_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    pairs, counts = np.unique(text_ids << 32 | entry_ids, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _compute_proximity(
    words: TokenizedTexts,
    text_ids: np.ndarray,
    is_offensive: np.ndarray,
    is_second_person: np.ndarray,
) -> np.ndarray:
    """Return each text's inverse minimum distance between offensive and second-person words."""
    proximity = np.zeros(len(words.offsets) - 1)
    positions = np.flatnonzero(is_offensive[words.ids])
    match_text_ids = text_ids[positions]
    for distance in range(_PROXIMITY_WINDOW, 0, -1):
        for neighbours in (positions - distance, positions + distance):
            in_bounds = (neighbours >= words.offsets[match_text_ids]) & (
                neighbours < words.offsets[match_text_ids + 1]
            )
            proximity[
                match_text_ids[in_bounds][
                    is_second_person[words.ids[neighbours[in_bounds]]]
                ]
            ] = (1 / distance)
    return proximity
