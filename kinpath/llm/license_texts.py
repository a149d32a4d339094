"""Text templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference text for ``label``. A ``min_similarity`` of 1 requires a word-for-word match."""

    label: str
    text: str
    min_similarity: float = 1.0


# The phrases that every scan reports.
BASE_PHRASES = (
    LicenseTemplate("mit", "under the MIT license"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# Additional names and identifiers for common licenses and rights statements.
LICENSE_NAMES = (
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("bsd-2-clause", "BSD 2-Clause"),
    LicenseTemplate("bsd-3-clause", "BSD 3-Clause"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
)

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "Public License as published by the Free Software Foundation, either version {} of the "
    "License, or (at your option) any later version."
)

# The opening text of each license's standard notice, fuzzy-matched to detect edited copies.
LICENSE_NOTICES = tuple(
    LicenseTemplate(label, text, min_similarity=0.7)
    for label, text in {
        "agpl-3": _GNU_NOTICE.format("Affero General", "3"),
        "apache-2": (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
            "file except in compliance with the License. You may obtain a copy of the License at"
        ),
        "bsd": (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"
        ),
        "gpl-2": _GNU_NOTICE.format("General", "2"),
        "gpl-3": _GNU_NOTICE.format("General", "3"),
        "isc": (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies."
        ),
        "lgpl-2.1": _GNU_NOTICE.format("Lesser General", "2.1"),
        "lgpl-3": _GNU_NOTICE.format("Lesser General", "3"),
        "mit": (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            'software and associated documentation files (the "Software"), to deal in the Software '
            "without restriction, including without limitation the rights to use, copy, modify, "
            "merge, publish, distribute, sublicense, and/or sell copies of the Software"
        ),
        "mpl-2": (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. "
            "If a copy of the MPL was not distributed with this file, You can obtain one at"
        ),
        "unlicense": (
            "This is free and unencumbered software released into the public domain. Anyone is "
            "free to copy, modify, publish, use, compile, sell, or distribute this software"
        ),
    }.items()
)

TEMPLATES = BASE_PHRASES + LICENSE_NAMES + LICENSE_NOTICES
