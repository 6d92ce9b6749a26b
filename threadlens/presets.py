"""Word lists that configure the jobs for one film franchise. Operators take them as arguments."""

# Substrings that identify movie-related text.
MOVIE_KEYWORDS = ("movie", "film", "cinema", "theater", "ticket", "screen")

# Substrings that identify franchise-related text.
FRANCHISE_KEYWORDS = (
    "avenger",
    "spiderman",
    "shang",
    "widow",
    "eternals",
    "venom",
    "wanda",
    "vision",
    "deadpool",
)

# Character names used to group posts into topics.
CHARACTERS = (
    "avenger",
    "spiderman",
    "shang-chi",
    "black widow",
    "eternals",
    "venom",
    "wanda vision",
    "deadpool",
)

# Filler words excluded from word clouds in addition to the standard stop words.
WORD_CLOUD_STOP_WORDS = (
    "think",
    "come",
    "val",
    "always",
    "length",
    "much",
    "content",
    "seeing",
    "today",
    "object",
    "talking",
    "going",
    "thing",
    "dtype",
    "now",
    "wondered",
    "know",
    "seen",
    "throughout",
)
