"""Default templates for the license scan."""

from typing import NamedTuple


class Template(NamedTuple):
    """A reference text, the license ``label`` it indicates, and the minimum similarity for a span to match it."""

    name: str
    label: str
    text: str
    min_similarity: float = 0.75


# Names of the three most common licenses. These must match word for word.
BASE_PHRASES = (
    Template("mit-name", "mit", "MIT License", 1.0),
    Template("apache-name", "apache", "Apache License", 1.0),
    Template("gpl-name", "gpl", "General Public License", 1.0),
)

# Other short phrases that indicate a license or the absence of one.
LICENSE_MARKERS = (
    Template("mpl-name", "mpl", "Mozilla Public License", 1.0),
    Template("lgpl-name", "lgpl", "Lesser General Public License", 1.0),
    Template("agpl-name", "agpl", "Affero General Public License", 1.0),
    Template("cc-by-mark", "cc-by", "CC BY 4.0", 1.0),
    Template("cc-by-nc-mark", "cc-by-nc", "CC BY-NC", 1.0),
    Template("cc-by-nd-mark", "cc-by-nd", "CC BY-ND", 1.0),
    Template("cc-by-sa-mark", "cc-by-sa", "CC BY-SA", 1.0),
    Template("reserved-mark", "all-rights-reserved", "All rights reserved", 1.0),
)

# Opening sentences of the standard notices, as published with each license.
NOTICES = (
    Template(
        "mit-notice",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "apache-notice",
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    Template(
        "gpl-notice",
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    Template(
        "bsd-notice",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    Template(
        "isc-notice",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
    ),
    Template(
        "unlicense-notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = (*BASE_PHRASES, *LICENSE_MARKERS, *NOTICES)
