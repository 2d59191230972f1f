"""Text templates for license detection."""

import re
from dataclasses import dataclass


def tokenize_words(text: str) -> list[str]:
    """Tokenize text into runs of digits, lowercased ASCII letters and non-ASCII characters."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text that identifies the license named by `label`.

    If `key_phrases` are given, they must match word for word while the rest may vary. Otherwise, the entire
    `wording` must match. `base` marks templates that consist of just a license family name.
    """

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()
    base: bool = False


# License family names, short names of specific licenses, and distinctive sentences from the standard notices.
TEMPLATES = (
    LicenseTemplate("gpl", "GNU General Public License", base=True),
    LicenseTemplate("apache", "Apache License", base=True),
    LicenseTemplate("cc-by", "CC BY", base=True),
    LicenseTemplate("mit", "MIT License", base=True),
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0-1.0", "CC0 1.0"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache", "2.0"),
    ),
    LicenseTemplate(
        "gpl-2.0",
        "GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
        ("GNU General Public", "version 2"),
    ),
    LicenseTemplate(
        "gpl-3.0",
        "GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
        ("GNU General Public", "version 3"),
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public", "2.0"),
    ),
    LicenseTemplate(
        "epl",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
        ("Eclipse Public",),
    ),
    LicenseTemplate(
        "bsl-1.0",
        "Distributed under the Boost Software License, Version 1.0",
        ("Boost Software",),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
)
