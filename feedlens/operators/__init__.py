"""DataFrame -> DataFrame transforms; none triggers an action unless its docstring says it writes."""
