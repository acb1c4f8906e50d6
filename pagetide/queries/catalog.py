"""Registry of all queries by name, used by the CLI."""

import inspect

from pagetide.queries import (
    correlation,
    ingest,
    load,
    maintenance,
    marts,
    operations,
    quality,
    steps,
    streams,
    traffic,
)

QUERIES = {
    name: function
    for module in (
        correlation,
        ingest,
        load,
        maintenance,
        marts,
        operations,
        quality,
        steps,
        streams,
        traffic,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
