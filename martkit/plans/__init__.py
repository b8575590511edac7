"""Plans composed from operators: reports, profiling, the gated publish and warehouse loads."""
