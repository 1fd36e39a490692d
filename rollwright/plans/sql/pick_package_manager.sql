-- Each host's most preferred package manager.
WITH managers (priority, manager, install_command, remove_command, tput_package) AS (
    VALUES
        (1, 'apt', 'apt -y --no-install-recommends install', 'apt purge', 'ncurses-bin'),
        (2, 'dnf', 'dnf -y install', 'dnf remove', 'ncurses'),
        (3, 'yum', 'yum -y install', 'yum remove', 'ncurses'),
        (4, 'zypper', 'zypper install -y --no-recommends', 'zypper remove', 'ncurses-utils'),
        (5, 'pacman', 'pacman -Syu --noconfirm', 'pacman -Rsn', 'ncurses')
), best AS (
    SELECT host_id, min(priority) AS priority FROM host_commands JOIN managers ON manager = command GROUP BY host_id
)
SELECT host_id, manager, install_command, remove_command, tput_package
FROM hosts LEFT JOIN best USING (host_id) LEFT JOIN managers USING (priority)
