"""Phonetic encoding for Rioplatense Spanish, used to match names that sound alike."""

import re
import sys
import unicodedata

from pyspark import cloudpickle

# Regex substitutions from spelling to phoneme, applied in order. `C` represents the "ch" sound.
_PHONETIC_RULES = {
    "ch": "C",
    "h": "",
    "g([ei])": r"j\1",
    "gu([ei])": r"g\1",
    "c([ei])": r"s\1",
    "qu|[cq]": "k",
    "ll|y": "i",
    "x": "ks",
    "z": "s",
    "[vw]": "b",
}

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def spanish_sound(name: str) -> str:
    """Return a phonetic key, so that names such as Villa Gómez and Biya Gomes match."""
    key = re.sub("[^a-z0-9]", "", unicodedata.normalize("NFKD", name).lower())
    for pattern, replacement in _PHONETIC_RULES.items():
        key = re.sub(pattern, replacement, key)
    return re.sub(r"([a-z])\1+", r"\1", key)
