"""Text templates for license detection."""

import re
from dataclasses import dataclass

from adweave.errors import SettingsError
from adweave.llm.columns import LOWERCASE_WORD_PATTERN


def split_words(text: str) -> list[str]:
    """Split template text into words, using the same tokenization as for documents."""
    return re.findall(LOWERCASE_WORD_PATTERN, text.encode().lower().decode())


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text and matching thresholds for the license `label`.

    A passage matches if it covers at least `min_coverage` of the template's IDF weight, with each word
    within `slack` positions of its expected offset, and contains all `key_phrases` word for word.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...]
    min_coverage: float = 0.75
    slack: int = 3

    def __post_init__(self) -> None:
        if (
            not split_words(self.text)
            or not 0 < self.min_coverage <= 1
            or self.slack < 0
        ):
            raise SettingsError(
                f"The template for {self.label} needs words, a coverage up to 1 and a slack from 0."
            )
        for phrase in self.key_phrases:
            self.offset_of(phrase)

    def offset_of(self, phrase: str) -> int:
        """Return the word offset of a key phrase's first occurrence in the template."""
        words = split_words(self.text)
        phrase_words = split_words(phrase)
        for offset in range(len(words)):
            if (
                phrase_words
                and words[offset : offset + len(phrase_words)] == phrase_words
            ):
                return offset
        raise SettingsError(
            f"The template for {self.label} lacks its key phrase {phrase!r}."
        )


def exact_match_template(label: str, name: str) -> LicenseTemplate:
    """Create a template that matches the words of `name` as an exact phrase."""
    return LicenseTemplate(label, name, (name,), min_coverage=1, slack=0)


# Names of the three most common license families.
FAMILY_NAME_TEMPLATES = (
    exact_match_template("mit", "MIT License"),
    exact_match_template("apache", "Apache License"),
    exact_match_template("gpl", "General Public License"),
)

# Names and identifiers of other licenses and variants.
OTHER_NAME_TEMPLATES = (
    exact_match_template("mit", "SPDX-License-Identifier: MIT"),
    exact_match_template("apache", "SPDX-License-Identifier: Apache"),
    exact_match_template("gpl", "SPDX-License-Identifier: GPL"),
    exact_match_template("lgpl", "Lesser General Public License"),
    exact_match_template("agpl", "Affero General Public License"),
    exact_match_template("mpl", "Mozilla Public License"),
    exact_match_template("epl", "Eclipse Public License"),
    exact_match_template("bsd", "BSD License"),
    exact_match_template("bsd", "BSD-2-Clause"),
    exact_match_template("bsd", "BSD-3-Clause"),
    exact_match_template("isc", "ISC License"),
    exact_match_template("cc0", "CC0 1.0"),
    exact_match_template("cc-by", "CC BY 4.0"),
    exact_match_template("cc-by-sa", "CC BY-SA"),
    exact_match_template("cc-by-nc", "CC BY-NC"),
    exact_match_template("cc-by-nd", "CC BY-ND"),
)

# Opening sentences of standard license notices, with the key phrases essential to each license grant.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ("is hereby granted", "without restriction"),
    ),
    LicenseTemplate(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License",
        ("Apache", "except in compliance"),
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
        ("you can redistribute it", "GNU General Public"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
        ("for any purpose", "is hereby granted"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)

TEMPLATES = (*FAMILY_NAME_TEMPLATES, *OTHER_NAME_TEMPLATES, *NOTICE_TEMPLATES)
