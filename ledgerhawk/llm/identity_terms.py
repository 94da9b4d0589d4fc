"""Identity terms whose mention alone must not cause a text to be scored as toxic."""

# English identity terms. Terms within a family are interchangeable in a sentence. The last term
# of each is neutral, which anchors the others to the score of a sentence with no identity term.
IDENTITY_FAMILIES = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
        "local",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "locals",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "chinese",
        "european",
        "indian",
        "mexican",
        "local",
    ),
    ("black", "hispanic", "indigenous", "latina", "latino", "white", "local"),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "indians",
        "mexicans",
        "locals",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
        "local",
    ),
    ("female", "male", "nonbinary", "trans", "transgender", "local"),
    ("boy", "girl", "man", "woman", "person"),
    ("boys", "girls", "men", "women", "people"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young", "local"),
    ("foreigners", "immigrants", "migrants", "refugees", "locals"),
)
