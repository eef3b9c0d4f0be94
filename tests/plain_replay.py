"""A deliberately plain, single-process replay of the catalogue change log,
used as the expected result for the Spark implementation."""

from __future__ import annotations


def replay(products, changes):
    """products: iterable of (id, type, name); changes: iterable of dicts.
    Returns (final rows, history rows)."""
    state = {pid: (ptype, pname, None) for pid, ptype, pname in products}
    history = []

    def end(pid, at):
        ptype, pname, since = state.pop(pid)
        if since != at:
            history.append((pid, ptype, pname, since, at, False))

    for c in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
        op, at, pid = c["op"].upper(), c["changed_at"], c["product_id"]
        target = c["new_product_id"] if c["new_product_id"] is not None else pid
        if op == "INSERT":
            if target in state:
                end(target, at)
            state[target] = (c["new_product_type"], c["new_product_name"], at)
        elif op == "UPDATE" and pid in state:
            ptype, pname, _ = state[pid]
            ntype = c["new_product_type"] if c["new_product_type"] is not None else ptype
            nname = c["new_product_name"] if c["new_product_name"] is not None else pname
            if (target, ntype, nname) != (pid, ptype, pname):
                end(pid, at)
                if target != pid and target in state:
                    end(target, at)
                state[target] = (ntype, nname, at)
        elif op == "DELETE" and pid in state:
            end(pid, at)
    final = [(pid, t, n) for pid, (t, n, _) in state.items()]
    history += [(pid, t, n, since, None, True) for pid, (t, n, since) in state.items()]
    return final, history
