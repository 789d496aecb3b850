"""Common given names, titles, and syllables for generating synthetic names, by Unicode script."""

import random
import unicodedata
from typing import NamedTuple


class Script(NamedTuple):
    """A script's common given names, and the letters and suffixes used for synthetic names."""

    female: tuple[str, ...]
    male: tuple[str, ...]
    consonants: str
    vowels: str
    female_ending: str
    male_ending: str
    family_ending: str

    def invent(self, suffix: str, num_syllables: int, rng: random.Random) -> str:
        """Generate a random, pronounceable lowercase name."""
        return (
            "".join(map(rng.choice, [self.consonants, self.vowels] * num_syllables))
            + suffix
        )


def _split_names(names: str) -> tuple[str, ...]:
    return tuple(names.split())


# Common given names that are not also ordinary words, plus letters and suffixes for synthetic names.
SCRIPTS = {
    "LATIN": Script(
        _split_names(
            "aisha alice amanda anna barbara camille carmen charlotte chloé claudia elena "
            "elizabeth emily emma fatima giulia hannah isabel jane jennifer jessica julia laura "
            "linda lisa lucía maria maría marie mary monika nathalie olivia patricia priya sabine "
            "sarah sofia sophie susan ursula"
        ),
        _split_names(
            "ahmed alejandro andreas andrew antonio carlos charles christopher daniel david "
            "françois george giuseppe hans jacques james javier john josé joseph juan jürgen klaus "
            "luis matthew michael miguel mohammed nicolas paul peter philippe pierre rahul richard "
            "robert stefan thomas william wolfgang"
        ),
        consonants="bdfgklmnprstv",
        vowels="aeiou",
        female_ending="lia",
        male_ending="nus",
        family_ending="ren",
    ),
    "CYRILLIC": Script(
        _split_names(
            "анастасия анна екатерина елена ирина мария наталья ольга светлана татьяна"
        ),
        _split_names(
            "александр алексей андрей владимир дмитрий иван михаил николай павел сергей"
        ),
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
        female_ending="на",
        male_ending="слав",
        family_ending="нов",
    ),
    "GREEK": Script(
        _split_names("αικατερίνη βασιλική γεωργία ελένη μαρία σοφία"),
        _split_names("γεώργιος γιάννης δημήτριος κωνσταντίνος νίκος παναγιώτης"),
        consonants="βγδκλμνπρτ",
        vowels="αειο",
        female_ending="νία",
        male_ending="ρος",
        family_ending="κης",
    ),
}

# Honorifics that precede a name.
TITLES = {
    "female": (
        "Mrs",
        "Ms",
        "Miss",
        "Frau",
        "Madame",
        "Mme",
        "Señora",
        "Sra",
        "госпожа",
        "κυρία",
    ),
    "male": ("Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "господин", "κύριος"),
    "unknown": ("Dr", "Prof"),
}

# Suffixes of Russian family names whose feminine form appends an "а".
GENDERED_FAMILY_ENDINGS = ("ов", "ев", "ёв", "ин")

GENDER_OF_NAME = {
    name: gender
    for script in SCRIPTS.values()
    for gender, names in (("female", script.female), ("male", script.male))
    for name in names
}
GENDER_OF_TITLE = {
    title: gender for gender, titles in TITLES.items() for title in titles
}


def detect_script(name: str) -> Script | None:
    """Return the script of the name's first letter, or None if it is unsupported."""
    return SCRIPTS.get(unicodedata.name(name[0], "").partition(" ")[0])
