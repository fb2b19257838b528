"""The retail warehouse built from the ES and UK shop feeds."""
