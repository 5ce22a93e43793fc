"""Graph algorithms on DataFrames. Vertex ids are strings and compare bytewise."""
