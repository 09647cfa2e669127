"""Music preset: the fixed word lists and orders that the feature and genre jobs use.

Every list is kept in its natural order because position carries meaning
(vector dimensions, first-match precedence). Other domains can pass their own
lists to the functions that take them as parameters.
"""

from __future__ import annotations

# Seven per-band audio measurements that are standardized, in vector order.
NUMERIC_FEATURES = [
    "average_loudness",
    "bpm",
    "danceability",
    "dynamic_complexity",
    "mfcc_zero_mean",
    "onset_rate",
    "tuning_frequency",
]

# The two categorical measurements.
KEY_FEATURES = ["key_key", "key_scale"]

# Measurement columns of each family, in table order.
FAMILY_COLUMNS = {
    "lowlevel": ["average_loudness", "dynamic_complexity", "mfcc_zero_mean"],
    "rhythm": ["bpm", "danceability", "onset_rate"],
    "tonal": ["key_key", "key_scale", "tuning_frequency"],
}

# Band feature columns in the order the band feature table stores them
# (alphabetical after the counts).
BAND_FEATURE_COLUMNS = sorted(NUMERIC_FEATURES + KEY_FEATURES)

# Twelve pitch classes in one-hot order; flats are deliberately absent.
PITCH_CLASSES = ["A", "A#", "B", "C", "C#", "D", "D#", "E", "F", "F#", "G", "G#"]

# Exact-token genre synonyms applied after splitting on "/".
GENRE_SYNONYMS = {
    "Death": "Death Metal",
    "Black": "Black Metal",
    "Heavy": "Heavy Metal",
    "Thrash": "Thrash Metal",
    "Doom": "Doom Metal",
    "Sludge": "Sludge Metal",
    "Stoner": "Stoner Metal",
    "Melodic Death": "Melodic Death Metal",
    "Progressive": "Progressive Metal",
    "Crossover": "Crossover Thrash",
    "Rock": "Hard Rock",
}

# Fifty genre indicators, in vector order.
GENRE_VOCABULARY = [
    "Death Metal", "Black Metal", "Thrash Metal", "Heavy Metal", "Melodic Death Metal",
    "Grindcore", "Power Metal", "Groove Metal", "Metalcore", "Brutal Death Metal",
    "Progressive Metal", "Hard Rock", "Doom Metal", "Raw Black Metal", "Sludge Metal",
    "Crossover Thrash", "Stoner Metal", "Gothic Metal", "Deathcore", "Speed Metal",
    "Symphonic Metal", "Folk Metal", "Atmospheric Black Metal", "Industrial Metal",
    "Symphonic Black Metal", "Technical Death Metal", "Progressive Death Metal",
    "Melodic Black Metal", "Post-Metal", "Viking Metal",
    "Pagan Metal", "Punk", "Alternative Metal", "Ambient", "Depressive Black Metal",
    "Melodic Metalcore", "Blackened Death Metal", "Drone Metal", "Post-Black Metal",
    "Funeral Doom Metal",
    "Crust Punk", "Grunge", "Djent", "Melodic Power Metal", "Nu-Metal", "Psychedelic",
    "Post-Hardcore", "Post-Punk", "War Metal", "Neofolk",
]

# Coarse-genre keywords in precedence order; the short list stops after Alternative.
COARSE_KEYWORDS = [
    "Death", "Black", "Thrash", "Doom", "Power", "Heavy", "Progressive", "Folk",
    "Symphonic", "Gothic", "Groove", "Speed", "Metalcore", "Deathcore", "Grindcore",
    "Sludge", "Stoner", "Industrial", "Nu", "Alternative", "Djent", "Post",
    "Avant-garde", "Experimental", "Crust", "Punk",
]
COARSE_KEYWORDS_SHORT = COARSE_KEYWORDS[:20]

# Leading qualifiers removed (at most one, first match) to get a base genre.
BASE_GENRE_PREFIXES = [
    "Progressive ", "Symphonic ", "Melodic ", "Atmospheric ", "Technical ", "Brutal ",
    "Raw ", "Epic ", "Avant-garde ", "Experimental ", "Post-", "Neo-", "Old School ",
]

# Response markers of a bot-challenge page instead of real content.
CHALLENGE_MARKERS = ["Just a moment", "challenge-platform"]

# Host and patterns of band pages. The linkage pattern searches anywhere in a
# registry url with a greedy middle; the in-page pattern allows one segment.
BAND_PAGE_HOST = "metal-archives.example"
LINKAGE_URL_PATTERN = r"metal-archives\.example/bands?/.+/(\d+)"
PAGE_LINK_PATTERN = r"/bands?/[^/]+/(\d+)"

# Markers of the end of a similar-artist list inside a page.
LIST_END_CELL_IDS = ("show_more", "no_artists")


def vector_dimension_names(with_genres: bool = True) -> list[str]:
    """Names of the feature vector dimensions, in order."""
    names = list(NUMERIC_FEATURES)
    names += [f"key_{k}" for k in PITCH_CLASSES]
    names.append("scale_major")
    if with_genres:
        names += ["genre_" + g.lower().replace(" ", "_") for g in GENRE_VOCABULARY]
    return names
