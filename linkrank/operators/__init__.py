"""DataFrame -> DataFrame building blocks: edge parsing, degrees, rank
steps, layout choices, table ordering, graph profiles, sketches and the
export analyses."""
