"""Fast approximate queries with known error bounds, based on sketches and sampling."""
