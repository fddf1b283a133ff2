"""Column expressions used by the operators: line parsing rules and UTC time parts."""
