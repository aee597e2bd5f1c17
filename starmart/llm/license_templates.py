"""Notice templates and identifying phrases for common licenses, with short labels."""

# Phrases that identify a license by exact match anywhere in a text.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# The GNU licenses with their full names and versions.
_GNU_LICENSES = (
    ("gpl-2", "General", "2"),
    ("gpl-3", "General", "3"),
    ("lgpl-2.1", "Lesser General", "2.1"),
    ("lgpl-3", "Lesser General", "3"),
    ("agpl-3", "Affero General", "3"),
)

# The Creative Commons licenses with their full names.
_CREATIVE_COMMONS_LICENSES = (
    ("cc-by", "Attribution"),
    ("cc-by-sa", "Attribution-ShareAlike"),
    ("cc-by-nd", "Attribution-NoDerivatives"),
    ("cc-by-nc", "Attribution-NonCommercial"),
    ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)

# Pairs of a label and its license's notice or opening sentence. A label may have several templates.
TEMPLATES = (
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    (
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("cc0", "CC0 1.0 Universal"),
    ("all-rights-reserved", "All rights reserved"),
    *(
        (label, f"GNU {name} Public License, version {version}")
        for label, name, version in _GNU_LICENSES
    ),
    *(
        (
            label,
            f"under the terms of the GNU {name} Public License as published by the Free Software "
            f"Foundation, either version {version} of the License",
        )
        for label, name, version in _GNU_LICENSES
    ),
    *((label, f"licensed under {label}") for label, _ in _CREATIVE_COMMONS_LICENSES),
    *(
        (label, f"Creative Commons {name}")
        for label, name in _CREATIVE_COMMONS_LICENSES
    ),
)
