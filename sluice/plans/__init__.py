"""Jobs and reports built from the operators, one module per business area."""
